"""Test correlations against exact arithmetic when squaring finite values overflows or underflows."""

import math
from fractions import Fraction

import pytest

from tests.tables import write_tables
from vicinage.operators.statistics import correlation_weights
from vicinage.plans import archive, listings
from vicinage.plans.inputs import sales
from vicinage.streaming.pricing import stream_feature_statistics

PRICES = [3000.0, 9000.0, 4000.0, 7000.0]
COLUMNS = [
    [10.0, 30.0, 20.0, 25.0],
    [10.0, 1e200, 20.0, 5.0],
    [1.7e308, -1.7e308, 1.6e308, 1e307],
    [1e-200, 4e-200, 0.0, 2e-200],
]


def centre(values):
    return sum(map(Fraction, values)) / len(values)


def expected_correlation(xs, ys, x_mean=None):
    dx = [Fraction(x) - (centre(xs) if x_mean is None else x_mean) for x in xs]
    dy = [Fraction(y) - centre(ys) for y in ys]
    sum_products = sum(a * b for a, b in zip(dx, dy))
    magnitude = math.sqrt(
        sum_products**2 / sum(a * a for a in dx) / sum(b * b for b in dy)
    )
    return pytest.approx(magnitude if sum_products > 0 else -magnitude, abs=1e-6)


def test_correlations_by_make(spark, tmp_path):
    listing_rows = [
        (
            4 * make + i,
            1,
            str(make),
            "",
            str(price),
            *[""] * 4,
            str(miles),
            "",
            "",
            None,
        )
        for make, column in enumerate(COLUMNS)
        for i, (price, miles) in enumerate(zip(PRICES, column))
    ]
    rows = sorted(
        listings.pearson_corr(
            spark, write_tables(tmp_path, listings=listing_rows)
        ).collect()
    )
    overall_mean = centre(sum(COLUMNS, []))
    assert [row.r_own for row in rows] == [
        expected_correlation(x, PRICES) for x in COLUMNS
    ]
    assert [row.r_overall for row in rows] == [
        expected_correlation(x, PRICES, overall_mean) for x in COLUMNS
    ]


def test_feature_correlations(spark, tmp_path):
    columns = [PRICES, *COLUMNS, *COLUMNS[:3]]
    points = [
        (n, 1, None, price, features)
        for n, (price, *features) in enumerate(zip(*columns))
    ]
    data_dir = write_tables(tmp_path, vehicle_points=points)
    for i, j, _, r in archive.feature_correlations(spark, data_dir).collect():
        assert r == expected_correlation(columns[i], columns[j])

    expected = [expected_correlation(column, PRICES) for column in columns[1:]]
    assert (
        correlation_weights(sales(spark, data_dir), "price", 7, signed=True).first()[0]
        == expected
    )
    stream_stats = sorted(stream_feature_statistics(spark, data_dir).collect())
    assert [row.pearson_r for row in stream_stats] == expected
    assert [row.mean_value for row in stream_stats] == pytest.approx(
        [*map(centre, columns[1:])]
    )
