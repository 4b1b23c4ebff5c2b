"""Brute-force reference implementations of the operators, and helpers to compare results."""

import math

import numpy as np

# Config overrides that force small test tables through the plans used for large inputs.
PLANS = {
    "broadcast": {},
    "scan": {
        "spark.vicinage.broadcast_bytes": "16000",
        "spark.vicinage.task_bytes": "3000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    },
    "cells": {
        "spark.vicinage.broadcast_bytes": "0",
        "spark.vicinage.cell_points": "12",
    },
    "tiles": {
        "spark.vicinage.broadcast_bytes": "0",
        "spark.vicinage.cell_points": "150",
        "spark.vicinage.task_bytes": "3000",
    },
}


def distance(left, right, weights=None):
    total = 0.0
    for a, b, weight in zip(left, right, weights or [1.0] * len(left), strict=True):
        if weight:
            total += (a - b) * (a - b) * weight
    return math.sqrt(total) if total >= 0 else math.nan


def nearest(features, points, k, weights=None):
    """Return (id, distance) for the k nearest (id, features) pairs, using a full sort."""
    distances = [
        (point_id, distance(features, vector, weights)) for point_id, vector in points
    ]
    distances.sort(key=lambda p: (1, 0, p[0]) if math.isnan(p[1]) else (0, p[1], p[0]))
    return distances[:k]


def make_vectors_with_ties(count, num_features, seed):
    """Generate vectors with many ties: mostly low-cardinality features, about 1/3 identical rows."""
    rng = np.random.default_rng(seed)
    vectors = rng.integers(0, 4, (count, num_features)) / 3
    vectors[:, 0] = rng.integers(0, 60, count) / 59
    vectors[rng.random(count) < 1 / 3] = 1 / 3
    return vectors.tolist()


def values_match(actual, expected, tolerance=1e-9):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        if math.isnan(actual) or math.isnan(expected):
            return math.isnan(actual) and math.isnan(expected)
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""

    def sort_key(row):
        return [
            f"{value + 0.0:.5e}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert values_match(
            row, expected_row, tolerance
        ), f"{row} instead of {expected_row}"
