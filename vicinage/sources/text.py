"""Read raw lines from text files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from vicinage.sources.folders import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of a UTF-8 file, directory or glob as ``line_text``, including blank lines."""
    return spark.read.text(path).toDF("line_text")


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read lines with ``file_name`` and a sequential, 1-based ``line_id`` across the sorted files.

    Train/test splits and tie-breaks depend on the ids, so the ids must not depend on input
    partitioning. Each line is checkpointed with its position in its partition, and a running sum
    over one row per file split converts positions to ids. ``preprocess`` can first replace the text
    with something smaller to keep it out of the checkpoint; it must preserve all rows and all other
    columns.
    """
    raw_lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
    )
    lines = materialize(preprocess(raw_lines))
    split_key = ["file_name", "split_start"]
    sizes = lines.groupBy(split_key).agg(
        count("*").alias("size"), F.max("place").alias("last")
    )
    id_offset = F.sum("size").over(Window.orderBy(split_key)) - col("last")
    return (
        lines.join(sizes.select(*split_key, id_offset.alias("shift")), split_key)
        .select((col("place") + col("shift")).alias("line_id"), *lines.columns)
        .drop("split_start", "place")
    )
