"""Helpers for the shared working directory and for paths on any Hadoop file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from vicinage.session import is_local

EDITION_PATTERN = re.compile(r"edition-([0-9]{6})")


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. On a cluster, a folder on one machine would be
    invisible to the others and would vanish with it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="vicinage-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Return ``output`` if set, otherwise a unique path under the shared directory."""
    return output or f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def next_edition(spark: SparkSession, path: str) -> str:
    """Return the directory for the next version of the result at ``path``.

    Each run writes an ``edition-NNNNNN`` directory, and the latest committed one is current.
    Nothing is deleted, so a failed run leaves the previous result intact and concurrent readers
    keep their files. Raises ``ValueError`` if ``path`` contains anything else, since it is probably
    mistyped.
    """
    names = list_names(spark, path)
    if not all(map(EDITION_PATTERN.fullmatch, names)):
        raise ValueError(f"{path} holds something other than an earlier result")
    latest_version = max(
        (int(EDITION_PATTERN.fullmatch(name)[1]) for name in names), default=0
    )
    return f"{path}/edition-{latest_version + 1:06d}"


def current_edition(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed version of the result at ``path``."""
    committed = list(
        filter(EDITION_PATTERN.fullmatch, list_completed_folders(spark, path))
    )
    if not committed:
        raise FileNotFoundError(f"{path} holds no complete result")
    return f"{path}/{max(committed)}"


def success_marker_writer(df: DataFrame) -> DataFrameWriter:
    """Return an error-if-exists writer that emits ``_SUCCESS`` regardless of cluster defaults."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return [status.getPath().getName() for status in statuses]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves the same way on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    return len(_glob(spark, pattern))


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    return [status.getPath().getName() for status in _glob(spark, pattern)]


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Check a file, or the first file of a directory or glob, for the Parquet magic bytes."""
    files = spark.read.option("recursiveFileLookup", True).text(path).inputFiles()
    if not files:
        return False
    fs, hadoop_path = _resolve(spark, unquote(min(files)))
    with closing(fs.open(hadoop_path)) as file:
        return file.readNBytes(4) == b"PAR1"


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_completed_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the subdirectories of ``path`` that have a ``_SUCCESS`` marker."""
    return [
        marker.getPath().getParent().getName()
        for marker in _glob(spark, f"{path}/*/_SUCCESS")
    ]


def _glob(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve(spark, pattern)
    return fs.globStatus(hadoop_path) or ()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
