"""Read and clean crawled CSV lines, and audit the rejected ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, replace

from vicinage.operators import cleaning
from vicinage.operators.cleaning import names
from vicinage.operators.repair import repair_records
from vicinage.plans.inputs import (
    read_validated_lines,
    read_crawled_lines,
    load_vehicle_spec,
)
from vicinage.sources.folders import materialize, output_folder
from vicinage.sources.stored import overwrite_table
from vicinage.sources.text import read_lines
from vicinage.vehicles import (
    CODE_COLUMNS,
    DESCRIPTIVE_FIELDS,
    LINE_FIELD_COUNT,
    VEHICLE,
)


def scan_delimited(spark: SparkSession, text_files: str) -> DataFrame:
    """Extract the eight vehicle fields from each line of ragged text files, splitting on every comma.

    Headers and blank lines are not skipped. Missing trailing fields are null.
    """
    comma_count = octet_length("line_text") - octet_length(
        replace("line_text", lit(","))
    )
    fields_df = cleaning.project_fields(read_lines(spark, text_files), VEHICLE.fields)
    return fields_df.select((comma_count + 1).alias("n_fields"), *names(VEHICLE.fields))


def scan_quoted(spark: SparkSession, source: str) -> DataFrame:
    """Parse lines with CSV quoting, which recovers listings whose names contain commas.

    Drops headers, malformed lines, and lines that end before the last vehicle field.
    """
    fields = sorted(
        [*VEHICLE.fields, *DESCRIPTIVE_FIELDS], key=lambda field: field.position
    )
    return (
        cleaning.project_fields(read_crawled_lines(spark, source), fields, quoted=True)
        .filter(~col("is_short") & ~col("price").eqNullSafe("price"))
        .select("line_id", *names(fields))
    )


def project_fields(spark: SparkSession, source: str) -> DataFrame:
    """Extract the eight vehicle fields from each crawled line as raw strings."""
    fields_df = cleaning.project_fields(
        read_crawled_lines(spark, source), VEHICLE.fields
    )
    return fields_df.select("line_id", *names(VEHICLE.fields))


def clean_records(
    spark: SparkSession, source: str, *, quoted: bool = False, output: str | None = None
) -> DataFrame:
    """Write valid lines as typed, encoded listings, and quarantine the rest.

    Writes two tables: ``clean``, which is returned, and ``quarantine``, which holds each rejected
    line's raw text and rejection ``reason``.
    """
    folder = output_folder(spark, output, "clean_records")
    spec = load_vehicle_spec(spark, source)

    def validate(lines: DataFrame) -> DataFrame:
        return cleaning.clear_valid_line_text(
            cleaning.validate_lines(lines, spec, quoted=quoted)
        )

    validated_df = materialize(read_crawled_lines(spark, source, validate))
    valid_df, rejected_df = cleaning.split_valid_and_rejected(validated_df, spec)
    overwrite_table(rejected_df, f"{folder}/quarantine")
    clean_df = valid_df.select("line_id", *names(VEHICLE.fields))
    return overwrite_table(clean_df.withColumnsRenamed(CODE_COLUMNS), f"{folder}/clean")


def audit_rejected_lines(spark: SparkSession, source: str) -> DataFrame:
    """Count each export file's lines by outcome: ``kept``, or the first rejection reason."""
    file_line_count = F.sum("n_lines").over(Window.partitionBy("file_name"))
    return (
        read_validated_lines(spark, source, load_vehicle_spec(spark, source))
        .groupBy("file_name", "outcome")
        .agg(count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
        .withColumn("file_share", col("n_lines") / file_line_count)
        .select("file_name", "outcome", "n_lines", "file_share", "first_line_id")
    )


def repair_broken_records(spark: SparkSession, source: str) -> DataFrame:
    """Merge multiline records and recover truncated ones before cleaning.

    The result has the crawled lines' schema, with a ``repair`` column for the action on each row.
    """
    return repair_records(
        read_crawled_lines(spark, source),
        load_vehicle_spec(spark, source),
        LINE_FIELD_COUNT,
    )
