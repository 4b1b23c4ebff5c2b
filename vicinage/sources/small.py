"""Convert small tables, such as lookups and parameter grids, between Spark and Python."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

MAX_LOOKUP_ROWS = 10_000


def collect_small(lookup: DataFrame, limit: int = MAX_LOOKUP_ROWS) -> list[Row]:
    """Collect a small table to the driver. Raise rather than truncate if it exceeds ``limit``."""
    rows = lookup.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"a lookup table of {lookup.columns} has more than {limit} rows"
        )
    return rows


def as_literal(lookup: DataFrame) -> Column:
    """Convert a small table to a literal array of structs, to explode alongside other rows."""
    rows_json = json.dumps([row.asDict() for row in collect_small(lookup)])
    return from_json(lit(rows_json), ArrayType(lookup.schema))


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed Python rows in the plan as a local relation, so scanning it starts no Python task."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
