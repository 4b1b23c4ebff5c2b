"""Parse text into typed records: extract fields, cast numbers, encode categories, drop outliers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    get,
    isnull,
    lit,
    size,
    struct,
    substring_index,
    try_element_at,
    when,
)

from vicinage.functions.numbers import strictly_between
from vicinage.functions.text import parse_finite_decimal, split_quoted_fields, unquote
from vicinage.sources.small import collect_small

KEPT = "kept"


@dataclass(frozen=True)
class Field:
    """A record field and its zero-based position in a line.

    The field is categorical if ``codes`` is set, and numeric otherwise. ``scale`` is the range that
    maps to 0..1; if omitted, the range is fitted to the data.
    """

    name: str
    position: int
    codes: Mapping[str, int] | None = None
    scale: tuple[float, float] | None = None

    @classmethod
    def ordinal(cls, name: str, position: int, *categories: str) -> Field:
        """Create a categorical field with values encoded as 0, 1, 2, ... in the order given."""
        codes = {category: code for code, category in enumerate(categories)}
        return cls(name, position, codes, (0, len(categories) - 1))

    def value(self) -> Column:
        """Convert this field's text to a number or category code, or null if it is invalid."""
        if self.codes is None:
            return parse_finite_decimal(self.name)
        entries = (lit(part) for entry in self.codes.items() for part in entry)
        return try_element_at(create_map(*entries).cast("map<string, int>"), self.name)


@dataclass(frozen=True)
class RecordSpec:
    """A record schema: the label, the ordered features, and the label's exclusive bounds."""

    label: Field
    features: tuple[Field, ...]
    floor: float
    ceiling: float

    @property
    def fields(self) -> tuple[Field, ...]:
        return (self.label, *self.features)

    @property
    def numbers(self) -> list[Field]:
        return [field for field in self.fields if field.codes is None]

    @property
    def categories(self) -> list[Field]:
        return [field for field in self.fields if field.codes is not None]

    @property
    def fitted(self) -> list[Field]:
        """The features whose scaling range is fitted to the data."""
        return [field for field in self.features if field.scale is None]

    def in_bounds(self, column: str | None = None) -> Column:
        return strictly_between(column or self.label.name, self.floor, self.ceiling)

    def with_codes(self, lookup: DataFrame) -> RecordSpec:
        """Return a copy with codes from a ``field_name, category, code`` table, preserving scales."""
        codes = {field.name: {} for field in self.categories}
        for name, category, code in collect_small(
            lookup["field_name", "category", "code"]
        ):
            if name in codes:
                codes[name][category] = code
        features = (
            replace(field, codes=codes.get(field.name)) for field in self.features
        )
        return replace(self, features=tuple(features))


def names(fields: Iterable[Field]) -> list[str]:
    return [field.name for field in fields]


def project_fields(
    lines: DataFrame,
    fields: Iterable[Field],
    *,
    quoted: bool = False,
    column: str = "line_text",
) -> DataFrame:
    """Add a string column per field, and an ``is_short`` flag for lines with too few fields.

    By default every comma is a delimiter and quotes are literal. With ``quoted``, CSV quoting rules
    apply, empty fields are null, and parsing stops at a line's first malformed field.
    """
    positions = {field.name: field.position for field in fields}
    min_fields = max(positions.values()) + 1
    split = F.split(column, ",", min_fields + 1)
    raw_values = {
        name: get("split_fields", position) for name, position in positions.items()
    }
    if quoted:
        # Most lines have no quotes in the required fields, and a plain split is much faster.
        has_quotes = substring_index(column, ",", min_fields).contains('"')
        split = when(has_quotes, split_quoted_fields(column)).otherwise(split)
        raw_values = {name: unquote(text) for name, text in raw_values.items()}
    return (
        with_columns_no_pushdown(lines, {"split_fields": split})
        .withColumns({**raw_values, "is_short": size("split_fields") < min_fields})
        .drop("split_fields")
    )


def convert_fields(records: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Convert each field's text to a number or category code. Invalid values become null."""
    return with_columns_no_pushdown(
        records, {field.name: field.value() for field in fields}
    )


def cast_numeric(records: DataFrame, spec: RecordSpec) -> DataFrame:
    """Cast numeric fields to double, dropping records where any is not a finite decimal."""
    return convert_fields(records, spec.numbers).dropna(subset=names(spec.numbers))


def encode_ordinal(records: DataFrame, spec: RecordSpec) -> DataFrame:
    """Encode categorical fields, dropping records where any has no exact dictionary match."""
    return convert_fields(records, spec.categories).dropna(
        subset=names(spec.categories)
    )


def filter_outliers(records: DataFrame, spec: RecordSpec) -> DataFrame:
    """Keep records whose label, already numeric, is strictly between floor and ceiling."""
    return records.filter(spec.in_bounds())


def clean_records(records: DataFrame, spec: RecordSpec) -> DataFrame:
    """Convert text records to typed ones, dropping incomplete or invalid records and outliers."""
    return filter_outliers(cast_numeric(encode_ordinal(records, spec), spec), spec)


def validate_lines(
    lines: DataFrame, spec: RecordSpec, *, quoted: bool = False
) -> DataFrame:
    """Return all lines with converted fields and an ``outcome``: KEPT, or the first failed check.

    Failures are, in order: ``short``, the name of an invalid numeric field, the name of a field
    with an unknown category, or ``outlier``.
    """
    outcome = when(col("is_short"), "short")
    for name in names([*spec.numbers, *spec.categories]):
        outcome = outcome.when(isnull(name), name)
    outcome = outcome.when(spec.in_bounds(), KEPT).otherwise("outlier")
    converted = convert_fields(
        project_fields(lines, spec.fields, quoted=quoted), spec.fields
    )
    return converted.withColumn("outcome", outcome).drop("is_short")


def clear_valid_line_text(validated: DataFrame) -> DataFrame:
    """Set ``line_text`` to null on valid lines to save storage; only rejected lines need it."""
    return validated.withColumn(
        "line_text", when(col("outcome") != KEPT, col("line_text"))
    )


def split_valid_and_rejected(
    validated: DataFrame, spec: RecordSpec
) -> tuple[DataFrame, DataFrame]:
    """Return valid lines with converted fields, and rejected lines unchanged with a ``reason``."""
    is_valid = col("outcome") == KEPT
    rejected = validated.filter(~is_valid).drop(*names(spec.fields))
    return validated.filter(is_valid).drop("outcome"), rejected.withColumnRenamed(
        "outcome", "reason"
    )


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but prevent predicate pushdown from inlining the expressions.

    Pushed through a projection, a filter on eight fields would split the line eight times. It
    cannot be pushed through a generator, so the columns are wrapped in a single-row ``explode``.
    """
    if not columns:
        return df
    values = struct(*(column.alias(name) for name, column in columns.items()))
    computed = df.withColumn("computed", explode(array(values)))
    unpacked = {name: col("computed")[name] for name in columns}
    return computed.withColumns(unpacked).drop("computed")
