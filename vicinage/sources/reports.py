"""CSV exports that round-trip unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vicinage.sources.folders import (
    current_edition,
    success_marker_writer,
    next_edition,
)

# RFC 4180 quoting. By default Spark uses backslash escapes, trims spaces and drops NUL characters.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def check_header(header: Sequence[str], num_columns: int) -> None:
    if len(header) != num_columns:
        raise ValueError(
            f"the header has {len(header)} names for {num_columns} columns"
        )


def write_results_csv(results: DataFrame, header: Sequence[str], path: str) -> None:
    """Validate the header length, then write a new version of the export at ``path``."""
    check_header(header, len(results.columns))
    version_dir = next_edition(results.sparkSession, path)
    success_marker_writer(results.toDF(*header)).options(**CSV_OPTIONS).csv(version_dir)


def read_results_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the latest export with the given schema. Empty strings are read as null."""
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(current_edition(spark, path))
