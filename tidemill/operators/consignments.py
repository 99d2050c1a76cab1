"""Next-fit packing of each account's bookings into consignments: a :func:`scan_groups` step and its shortcut."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa

PACKED_SCHEMA = (
    "id bigint, account_id bigint, consignment bigint, consignment_units bigint"
)

# The open consignment's number and fill level in units.
PackingState = tuple[int, int]


def _get_quantities(bookings: pa.RecordBatch) -> list[int]:
    return [
        max(quantity or 0, 0) for quantity in bookings.column("quantity").to_pylist()
    ]


def pack(
    bookings: pa.RecordBatch, state: PackingState | None, capacity: int
) -> tuple[pa.RecordBatch, PackingState]:
    """Add each booking to the open consignment if it fits within ``capacity``, otherwise open a new consignment."""
    number, fill = state or (0, capacity + 1)
    numbers, totals = [], []
    for units in _get_quantities(bookings):
        number, fill = (
            (number, fill + units) if fill + units <= capacity else (number + 1, units)
        )
        numbers.append(number)
        totals.append(fill)
    packed = bookings.select(["id", "account_id"]).append_column(
        "consignment", pa.array(numbers, pa.int64())
    )
    return packed.append_column("consignment_units", pa.array(totals, pa.int64())), (
        number,
        fill,
    )


def packing_shortcut(
    batches: Iterable[pa.RecordBatch], capacity: int
) -> Callable[[PackingState | None], PackingState]:
    """Precompute the state transition over ``batches`` for every initial fill level.

    All levels above ``capacity`` are equivalent. Paths that overflow at the same booking are merged, so only distinct
    paths are simulated. Each path holds its fill level, a count of opened consignments, and an offset to that count
    for each initial level merged into it.
    """
    paths = [(level, 0, {level: 0}) for level in range(capacity + 2)]
    for bookings in batches:
        for units in _get_quantities(bookings):
            max_fill = capacity - units
            next_paths = []
            overflow_path = None
            for fill, opened, offsets in paths:
                if fill <= max_fill:
                    next_paths.append((fill + units, opened, offsets))
                elif overflow_path is None:
                    next_paths.append(
                        overflow_path := (min(units, capacity + 1), opened + 1, offsets)
                    )
                else:
                    delta = opened + 1 - overflow_path[1]
                    overflow_path[2].update(
                        (level, offset + delta) for level, offset in offsets.items()
                    )
            paths = next_paths
    outcomes = {
        level: (offset + opened, fill)
        for fill, opened, offsets in paths
        for level, offset in offsets.items()
    }

    def advance_state(state: PackingState | None) -> PackingState:
        number, level = state or (0, capacity + 1)
        opened, fill = outcomes[min(level, capacity + 1)]
        return number + opened, fill

    return advance_state
