"""Filter rules that restrict which points can be neighbours of a query.

A rule compares one integer column of the points, their *tag*, with up to two integer columns of
the query. It is applied before top-k selection, so a query still gets k neighbours whenever k
points qualify. A null on either side never matches.

``admits`` is evaluated on a range of tags. It may return false positives, but is exact when the
range is a single value, so the same predicate both prunes regions and filters points.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class Rule(NamedTuple):
    """A neighbour filter predicate. Create one with this module's factory functions."""

    tag: str
    query_columns: tuple[str, str]
    admits: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    span: float = math.inf


def between(
    tag_column: str, start_column: str, end_column: str, span: float = math.inf
) -> Rule:
    """Match points whose tag is between the query's ``start_column`` and ``end_column``, inclusive.

    ``span`` is the typical length of that range. Points whose tags differ by more are placed in
    separate regions, which speeds up narrow range queries without affecting results.
    """
    return Rule(
        tag_column,
        (start_column, end_column),
        lambda low, high, start, end: (high >= start) & (low <= end),
        span,
    )


def same(column: str) -> Rule:
    """Match points equal to the query in ``column``, running per-group searches in a single job."""
    return between(column, column, column, span=0)


def different(column: str) -> Rule:
    """Match points that differ from the query in ``column``, such as a cross-validation fold."""
    return Rule(
        column,
        (column, column),
        lambda low, high, value, _: (low != value) | (high != value),
    )


def bit_unset(flags_column: str, bit_column: str) -> Rule:
    """Match points whose ``flags_column`` has a zero bit at the query's ``bit_column`` index."""
    return Rule(
        flags_column,
        (bit_column, bit_column),
        lambda low, high, bit, _: (low != high) | ((low >> bit) & 1 == 0),
    )
