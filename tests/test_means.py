"""Test that label means computed during the search match Spark's means of the neighbor lists."""

import pytest
from pyspark.sql.functions import col, lit

from tests.support import PLANS
from tests.test_neighbor_index import QUERIES, SCHEMA, make_rows
from vicinage.functions.lists import plain_mean, rank_weighted_mean
from vicinage.operators.neighbors import NeighborIndex, same
from vicinage.session import session_settings

VICINITIES_CONF = {
    "spark.vicinage.broadcast_bytes": "16000",
    "spark.vicinage.scan_probes": "0",
}
ALL_PLANS = {**PLANS, "vicinities": VICINITIES_CONF}


@pytest.mark.parametrize("plan", ALL_PLANS)
def test_means_computed_during_search_exactly_match_spark_means(spark, plan):
    points = spark.createDataFrame(make_rows(600, seed=5), SCHEMA)
    points = points.withColumn("label", col("label") / 7)
    queries = spark.createDataFrame(QUERIES, SCHEMA)
    k = lit([0, 1, 60, 900])[col("day") % 4]
    means = {
        "plain_mean": plain_mean("labels"),
        "rank_mean": rank_weighted_mean("labels"),
    }

    def search(**options):
        index = NeighborIndex(points, "id", "label", rules=[same("market")])
        return sorted(
            index.nearest(queries, k, **options).select("id", *means).collect()
        )

    expected = search(lists=["labels"], summary=means)
    with session_settings(spark, ALL_PLANS[plan]):
        assert search(lists=list(means)) == expected
    assert {row.plain_mean is None for row in expected} == {True, False}
