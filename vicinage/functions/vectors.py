"""Column expressions for fixed-length feature vectors."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_max, coalesce, expr, lit, size

from vicinage.functions.numbers import sql_double

# An array column name or a sequence of literal values.
Vector = str | Sequence[float]


def is_complete(column: str, num_features: int) -> Column:
    """Check that the array has exactly ``num_features`` values, all finite. Never returns null."""
    # array_max is NaN if any element is NaN; array_contains is null if it finds a null and no match.
    all_finite = (array_max(column) < math.inf) & ~array_contains(column, -math.inf)
    return coalesce((size(column) == num_features) & all_finite, lit(False))


def elements(column: str, num_features: int) -> list[Column]:
    return [expr(_element(column, index)) for index in range(num_features)]


def distance(
    left: Vector, right: Vector, num_features: int, weights: Vector | None = None
) -> Column:
    """Compute the Euclidean distance, optionally weighting each squared difference.

    Returns NaN if negative weights make the sum negative. The sum is unrolled so that it stays in
    codegen, and is evaluated in feature order to match the neighbor search bit for bit.
    """
    terms = ["0D"]
    for index in range(num_features):
        diff = f"({_element(left, index)} - {_element(right, index)})"
        terms.append(
            f"{diff} * {diff}" + (f" * {_element(weights, index)}" if weights else "")
        )
    return expr(f"sqrt({' + '.join(terms)})")


def _element(vector: Vector, index: int) -> str:
    return (
        f"`{vector}`[{index}]" if isinstance(vector, str) else sql_double(vector[index])
    )
