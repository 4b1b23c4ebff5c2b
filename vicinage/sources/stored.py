"""Job output tables, either fully overwritten or updated incrementally and safely across runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from vicinage.operators.joins import subtract_rows
from vicinage.sources.folders import (
    current_edition,
    list_completed_folders,
    success_marker_writer,
    matching_names,
    next_edition,
)


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new version of the Parquet table at ``path`` and read it back."""
    version_dir = next_edition(df.sparkSession, path)
    success_marker_writer(df).partitionBy(list(partition_by)).parquet(version_dir)
    return df.sparkSession.read.schema(df.schema).parquet(version_dir)


def load(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the latest version that ``overwrite_table`` committed at ``path``."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(current_edition(spark, path))


class VersionedTable:
    """A table stored as versioned Parquet directories, each a full snapshot or a delta.

    A directory is visible only once it has a ``_SUCCESS`` marker, so a partial write leaves the
    previous version readable. Rewriting a version creates a new directory that supersedes the old
    one, so replaying a micro-batch is idempotent. Concurrent writers are not supported. Nothing is
    ever deleted; superseded directories are no longer read and may be expired.
    """

    # Compaction fan-in: this many deltas are merged into one directory, and likewise at each higher
    # level. Reads stay cheap, and each row is rewritten only once per level.
    MAX_CHANGES = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)

    def exists(self) -> bool:
        return bool(self._current_folders())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        return self._combined(self._current_folders(before))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table by writing ``df`` as a full snapshot."""
        self._write(df, self._next_version() if version is None else version, "whole")

    def add(self, df: DataFrame, version: int | None = None) -> None:
        """Append ``df``, or upsert it if the table has a key."""
        version, span = self._next_version() if version is None else version, 1
        while (version + 1) % (span * self.MAX_CHANGES) == 0:
            span *= self.MAX_CHANGES
        if span == 1:
            return self._write(df, version, "changes")
        previous_folders = self._current_folders(version)
        to_compact = [
            name for name in previous_folders if _parse_version(name) > version - span
        ]
        first_version = _parse_first_version(to_compact[0]) if to_compact else version
        df = self._upserted(self._combined(to_compact), df)
        self._write(df, version, f"since-{first_version}" if first_version else "whole")

    def _combined(self, folders: Sequence[str]) -> DataFrame:
        delta_folders = [name for name in folders if not name.endswith("whole")]
        if not (self.key and delta_folders):
            return self._load(folders)
        updates = self._load(delta_folders)
        latest_row = max_by(struct(*updates.columns), "_metadata.file_path").alias(
            "row"
        )
        updates = updates.groupBy(self.key).agg(latest_row).select("row.*")
        return self._upserted(self._load(folders[: -len(delta_folders)]), updates)

    def _upserted(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            subtract_rows(base, updates, self.key) if self.key else base
        ).unionByName(updates)

    def _current_folders(self, before: int | None = None) -> list[str]:
        active_folders = []
        for name in sorted(list_completed_folders(self.spark, self.path), reverse=True):
            if before is None or _parse_version(name) < before:
                active_folders.insert(0, name)
                before = _parse_first_version(name)
        return active_folders

    def _next_version(self) -> int:
        return max(map(_parse_version, self._current_folders()), default=-1) + 1

    def _load(self, folders: Sequence[str]) -> DataFrame:
        paths = (f"{self.path}/{name}" for name in folders)
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df if folders else df.limit(0)

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        name = f"{version:010d}"
        if previous_attempts := matching_names(self.spark, f"{self.path}/{name}*"):
            name += f".{max(map(_parse_attempt, previous_attempts)) + 1:04d}"
        success_marker_writer(df).parquet(f"{self.path}/{name}-{kind}")


def _parse_version(folder: str) -> int:
    return int(folder.partition("-")[0].partition(".")[0])


def _parse_attempt(folder: str) -> int:
    """Parse the zero-based write attempt number from a directory name."""
    return int(folder.partition("-")[0].partition(".")[2] or 0)


def _parse_first_version(folder: str) -> int:
    """Return the earliest version that a directory covers."""
    if folder.endswith("changes"):
        return _parse_version(folder)
    return 0 if folder.endswith("whole") else int(folder.rpartition("-")[2])
