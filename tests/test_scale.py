"""Test scalability: skew handling, scan pruning and avoiding data movement for large tables."""

import math
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import assert_same_rows
from vicinage.operators.joins import null_safe_join, salted_join, subtract_rows
from vicinage.operators.neighbors import NeighborIndex, cells
from vicinage.operators.neighbors.batches import Points
from vicinage.operators.neighbors.cells import Cells
from vicinage.operators.neighbors.grid import Grid
from vicinage.plans import appraisals, archive, evaluation, preparation
from vicinage.session import session_settings

ROWS = 60_000
NO_BROADCAST_CONF = {
    "spark.vicinage.broadcast_bytes": "0",
    "spark.vicinage.cell_points": "2000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "24",
}


@pytest.fixture
def skewed(spark):
    """Yield points where a third share the same key and vector, with broadcasting disabled."""
    df = spark.range(ROWS, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    vector = array(*(F.hash("key", lit(dim)) / 2**31 for dim in range(2)))
    with session_settings(spark, NO_BROADCAST_CONF):
        yield df.withColumn("features", vector)


def executed_plan(df):
    df.collect()
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_aqe_splits_skewed_partition_when_joining_to_own_aggregate(skewed):
    df = skewed.drop("features")
    assert "skew=true" in executed_plan(
        null_safe_join(df, df.groupBy("key").count(), ["key"])
    )
    assert "skew=true" in executed_plan(subtract_rows(df, df.where("id > 9"), ["key"]))


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(skewed):
    left_df = skewed.drop("features")
    right_df = left_df.select("key").distinct().withColumn("copy", explode(lit([1, 2])))
    joined_df = salted_join(left_df, right_df, ["key"], spread_by="id").select(
        "key", "id", "copy"
    )
    assert max_partition_rows(joined_df) < 0.1 * 2 * ROWS
    assert joined_df.count() == 2 * ROWS
    assert joined_df.exceptAll(left_df.join(right_df, "key")).isEmpty()


def test_large_self_join_prunes_cells_and_balances_partitions(skewed, monkeypatch):
    visit_counts, collected = [], []

    def spy_plan_tiles(self, visits_df, plan_tiles=Cells._plan_tiles):
        visit_counts.append(visits_df.count())
        return plan_tiles(self, visits_df)

    def spy_to_arrow(df, to_arrow=type(skewed).toArrow):
        collected.append(to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(Cells, "_plan_tiles", spy_plan_tiles)
    monkeypatch.setattr(type(skewed), "toArrow", spy_to_arrow)
    index = NeighborIndex(skewed, "id")
    result_df = index.nearest(skewed, 3, lists=["neighbor_ids"])
    assert index._cells.count >= 30
    assert sum(visit_counts) < 1.5 * (2 * ROWS / 3)
    assert max(map(len, collected)) < 0.05 * ROWS
    assert (
        index._cells.points.groupBy("cell")
        .count()
        .where(f"count > {ROWS / 10}")
        .isEmpty()
    )
    assert max_partition_rows(result_df) < 0.1 * ROWS
    assert result_df.where("key = 0").groupBy("neighbor_ids").count().collect() == [
        ([0, 3, 6], 20_000)
    ]


def test_no_probe_visits_a_cell_twice(skewed, monkeypatch):
    passes = []

    def spy_plan_tiles(self, visits_df, plan_tiles=Cells._plan_tiles):
        passes.append(visits_df.select("probe_hash", "cell").collect())
        return plan_tiles(self, visits_df)

    monkeypatch.setattr(Cells, "_plan_tiles", spy_plan_tiles)
    NeighborIndex(skewed, "id").nearest(
        skewed.where("id < 300"), 20, weights=[1.0, -1.0]
    )
    visits = [visit for pass_visits in passes for visit in pass_visits]
    assert len(passes) > 1 and len(visits) == len(set(visits))


def test_routing_batch_size_is_independent_of_cell_count(spark):
    features = np.random.default_rng(0).random((2, 40_000))
    points = Points(
        np.arange(40_000), np.zeros(40_000), features, np.zeros((0, 40_000), int)
    )
    probe_params = {"weights": [1.0, 1.0], "terms": [0], "k": 1}
    probes = [{"features": vector, **probe_params} for vector in features.T[:4000]]
    rows = [
        {"probe": probe, "bound": {"distance": 0.005, "id": math.inf}}
        for probe in probes
    ]
    schema = StructType.fromDDL(
        """probe struct<features: array<double>, weights: array<double>, terms: array<bigint>,
        k: int>, bound struct<distance: double, id: double>"""
    )
    batch = pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))
    regions = Grid(points, []).regions
    for n_cells in (regions.count, 100_000):
        assert [
            *map(
                len,
                cells._route_rows(regions, batch, cells.INITIAL_ROUTE_WIDTH, n_cells),
            )
        ] == [4000]


@pytest.mark.parametrize("job", [evaluation.sweep_k, evaluation.compare_weightings])
def test_experiment_scans_points_once_without_building_cells(
    spark, folders, monkeypatch, job
):
    scans = []

    def spy_scan(index, *args, scan=NeighborIndex._scan):
        scans.append(index.size)
        return scan(index, *args)

    expected = job(spark, folders["sample"], test_rows=40).collect()
    monkeypatch.setattr(NeighborIndex, "_scan", spy_scan)
    monkeypatch.delattr(NeighborIndex, "_cells_for")
    with session_settings(spark, {"spark.vicinage.broadcast_bytes": "50000"}):
        assert_same_rows(
            job(spark, folders["sample"], test_rows=40).collect(), expected
        )
    assert len(scans) == 1


def test_search_finds_all_neighbors_despite_biased_sample(spark, monkeypatch):
    points = spark.range(3000).select("id", array(col("id") / 1).alias("features"))
    monkeypatch.setattr(type(points), "sample", lambda df, *_: df.where("id < 100"))
    with session_settings(spark, {"spark.vicinage.broadcast_bytes": "2000"}):
        actual = (
            NeighborIndex(points, "id").nearest(points.where("id = 0"), 500).collect()
        )
    assert [row.neighbor_ids for row in actual] == [list(range(500))]


def test_serving_index_pushes_down_cell_filter(skewed, monkeypatch):
    plans = []

    def spy_ask(*args, ask=Cells.ask):
        plans.append(executed_plan(result_df := ask(*args)))
        return result_df

    queries = skewed.where("id < 3")
    expected = NeighborIndex(skewed, "id").nearest(queries, 5).collect()
    monkeypatch.setattr(Cells, "ask", spy_ask)
    actual = NeighborIndex(skewed, "id", serving=True).nearest(queries, 5).collect()
    assert_same_rows(actual, expected, tolerance=0)
    assert plans and all(
        re.search(r"PushedFilters: .*(In|EqualTo)\(cell", plan) for plan in plans
    )


@pytest.mark.parametrize(
    ("job", "pushed", "unread"),
    [
        (archive.column_means, "GreaterThan(price,1000.0)", "sold_at"),
        (appraisals.class_counts, "LessThan(quoted_price,200000.0)", "listing_id"),
        (preparation.fit_ranges, "", "file_name"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, folders, job, pushed, unread
):
    plan = executed_plan(job(spark, folders["small_sample"]))
    assert pushed in re.search("PushedFilters: .*|$", plan).group()
    assert unread not in re.search("ReadSchema: .*", plan).group()
