"""I/O helpers for corpus tables, intermediate tables and files on shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from vicinage.session import session_settings
from vicinage.sources.folders import (
    count_matches,
    output_folder,
    qualify_path,
    shared_folder,
)
from vicinage.sources.tables import repartition_small_table, table_path

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
ROW_GROUP_BYTES = 16 << 20


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a data directory without enforcing a schema."""
    path = table_path(data_dir, name)
    return repartition_small_table(spark.read.parquet(path), path)


def materialize(df: DataFrame, name: str, scratch_dir: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, so it survives executor loss.

    Upstream shuffle files are released immediately, and Spark gets accurate size statistics, so it
    broadcasts the table only if it is small. If ``scratch_dir`` is given, the table is written
    there instead and deleted with that folder.
    """
    spark = df.sparkSession
    path = f"{scratch_dir or shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


def create_empty_folder(spark: SparkSession, folder: str | None, name: str) -> str:
    """Create ``folder``, or a default one in the shared folder. Raise if it is not empty."""
    folder = qualify_path(spark, output_folder(spark, folder, name))
    if count_matches(spark, f"{folder}/*"):
        raise ValueError(f"{folder} is not empty")
    file_system, path = _resolve_location(folder)
    file_system.create_dir(path)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder in the shared folder, deleting it if the ``with`` block succeeds."""
    folder = create_empty_folder(spark, None, "scratch")
    yield folder
    delete_folder(folder)


def open_file(location: str, compression: str | None = None) -> pa.NativeFile:
    """Open a file for reading. The stream is seekable unless it is compressed."""
    file_system, path = _resolve_location(location)
    file = file_system.open_input_file(path)
    return pa.CompressedInputStream(file, compression) if compression else file


def create_file(location: str, compression: str | None = None) -> pa.NativeFile:
    file_system, path = _resolve_location(location)
    return file_system.open_output_stream(path, compression, buffer_size=1 << 20)


def delete_file(location: str) -> None:
    file_system, path = _resolve_location(location)
    file_system.delete_file(path)


def delete_folder(location: str) -> None:
    file_system, path = _resolve_location(location)
    file_system.delete_dir(path)


@contextmanager
def atomic_write(
    location: str, compression: str | None = None
) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so task retries are safe."""
    temp_location = f"{location.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with create_file(temp_location, compression) as file:
        yield file
    file_system, path = _resolve_location(location)
    file_system.move(_resolve_location(temp_location)[1], path)


def _resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI (not percent-encoded) to an Arrow file system and path."""
    scheme, _, rest = location.partition(":")
    authority, _, path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest[1:])
    )
    scheme = "s3" if scheme == "s3a" else scheme
    file_system, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return file_system, f"{root.rstrip('/')}/{path}"
