"""A versioned object store backed by a catalog table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.sources.tables import Table

_VERSION_SCHEMA = "object_name string, size_bytes bigint, sha256 string, content binary, generation bigint"


@dataclass(frozen=True)
class ObjectTable:
    """Stores versioned files keyed by exact ``object_name``, with no restrictions on names or content.

    Writes append a new version and deletes append a tombstone, so existing data is never rewritten or removed.
    Each version stores its checksum, so buckets can be compared without reading file contents.
    """

    table: Table

    def listing(self) -> DataFrame:
        """Return the object_name, size_bytes, sha256 and generation of the latest version of each non-deleted file."""
        latest_version = F.max(F.struct("generation", "size_bytes", "sha256")).alias(
            "newest"
        )
        latest_df = (
            self._versions()
            .groupBy("object_name")
            .agg(latest_version)
            .select("object_name", "newest.*")
        )
        return latest_df.filter(F.col("sha256").isNotNull())

    def read(self, listing_df: DataFrame | None = None) -> DataFrame:
        """Join ``content`` onto ``listing_df``, which defaults to the full :meth:`listing`."""
        contents_df = self._versions().select("object_name", "generation", "content")
        return (self.listing() if listing_df is None else listing_df).join(
            contents_df, ["object_name", "generation"]
        )

    def write(self, files_df: DataFrame) -> None:
        """Write the ``content`` of each ``object_name`` in a single commit. Null content deletes the file."""
        generation = (self._versions().agg(F.max("generation")).first()[0] or 0) + 1
        content = F.col("content").cast("binary")
        metadata_columns = {
            "size_bytes": F.octet_length(content),
            "sha256": F.sha2(content, 256),
        }
        self.table.append(
            files_df.withColumns(
                metadata_columns | {"content": content, "generation": F.lit(generation)}
            )
        )

    def _versions(self) -> DataFrame:
        self.table.create(StructType.fromDDL(_VERSION_SCHEMA))
        return self.table.read()
