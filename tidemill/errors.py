"""Exception types that callers can handle individually."""


class TidemillError(Exception):
    """Base class for all Tidemill errors."""


class SourceUnavailable(TidemillError):
    """Raised when a source table, file or snapshot does not exist."""


class EmptyLoad(TidemillError):
    """Raised when a load has no rows. Its targets are left unchanged."""


class TableExists(TidemillError):
    """Raised when the target of a write in ``fail`` mode already exists."""


class ConstraintViolation(TidemillError):
    """Raised when rows about to be published violate a constraint of the target table."""


class InvalidManifest(TidemillError):
    """Raised when a snapshot manifest is unreadable or is missing a required key."""


class StatementFailed(TidemillError):
    """Raised when a statement in a script fails. None of the script's output is published."""

    def __init__(self, position: int, name: str):
        super().__init__(f"statement {position} ({name}) failed; nothing was published")
        self.position = position
        self.name = name
