"""Test repeated scans of a large table with a small query set, as used during tuning."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tests.support import nearest
from vicinage.operators.neighbors import NeighborIndex, index
from vicinage.operators.neighbors.block import GRID_MIN_PROBES
from vicinage.operators.neighbors.cells import point_bytes
from vicinage.operators.neighbors.questions import nearest_operation
from vicinage.session import session_settings

LIMITS = {"broadcast_bytes": "100000", "cores": "6", "tasks": "16"}


def test_repeated_scans_shuffle_no_points_and_few_neighbors(spark, monkeypatch):
    scanned_dfs, neighbor_counts = [], []

    def spy_ask(probes, points, *args, ask=index.ask_with_broadcast_probes):
        partials_df = ask(probes, points, *args)
        scanned_dfs.append(points)
        neighbor_counts.append(partials_df.agg(F.sum(size("neighbor_ids"))).first()[0])
        return partials_df

    monkeypatch.setattr(index, "ask_with_broadcast_probes", spy_ask)
    rows = list(enumerate(np.random.default_rng(0).random((4000, 2)).tolist()))
    points = spark.createDataFrame(rows, "id bigint, features array<double>")
    with session_settings(spark, {f"spark.vicinage.{k}": v for k, v in LIMITS.items()}):
        neighbor_index = NeighborIndex(points, "id")
    for weights in ([1.0, 2.0], [1.0, 0.0]):
        actual = neighbor_index.nearest(
            points.filter("id < 10"), 100, weights=weights
        ).collect()
        assert len(actual) == 10
        for row in actual:
            assert row.neighbor_ids == [
                i for i, _ in nearest(row.features, rows, 100, weights)
            ]
    assert max(neighbor_counts) < 3 * 10 * 100
    assert scanned_dfs[0] is scanned_dfs[1]
    assert "Exchange" not in scanned_dfs[0]._jdf.queryExecution().toString()


def make_point_batch(start_id, count, width):
    ids = np.arange(start_id, start_id + count)
    values = np.random.default_rng(start_id).random(count * width)
    features = pa.ListArray.from_arrays(np.arange(count + 1) * width, values)
    tags = pa.ListArray.from_arrays(np.zeros(count + 1, int), ids[:0])
    return pa.record_batch(
        {"id": ids, "label": ids * 1.0, "features": features, "tags": tags}
    )


def make_scan_task(spark, width, block_points):
    """Return the scan's per-partition function so it can be run and profiled in-process."""

    class StubDataFrame:
        def mapInArrow(self, task, schema):
            return task

    probes = spark.range(GRID_MIN_PROBES).selectExpr(
        f"struct(array_repeat(id / {GRID_MIN_PROBES}, {width}) AS features,"
        " array()::array<double> AS weights, array()::array<bigint> AS terms, 3 AS k) AS probe",
        "struct(double('nan') AS distance, double('inf') AS id) AS bound",
    )
    operation = nearest_operation(["neighbor_ids"])
    return index.ask_with_broadcast_probes(
        probes, StubDataFrame(), [], operation, block_points
    )


def test_scan_holds_one_block_in_memory_at_a_time(spark):
    width = 7
    block_points = 50_000
    batch_points = 5000
    task = make_scan_task(spark, width, block_points)
    peak_bytes = {}
    for n_blocks in (1, 3):
        start_ids = range(0, n_blocks * block_points, batch_points)
        tracemalloc.start()
        try:
            results = task(
                make_point_batch(start, batch_points, width) for start in start_ids
            )
            assert sum(map(len, results)) == n_blocks * GRID_MIN_PROBES
            peak_bytes[n_blocks] = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
    assert peak_bytes[3] < 1.15 * peak_bytes[1]
    # Allow for the points, their grid (padded to twice their size) and temporary search buffers.
    assert peak_bytes[3] < 5 * block_points * point_bytes(width, [])


def test_scan_skips_empty_batches_and_rejects_mixed_dimensions(spark):
    task = make_scan_task(spark, 2, 100)
    [result] = task(
        iter(
            [
                make_point_batch(0, 0, 2),
                make_point_batch(0, 2, 2),
                make_point_batch(2, 1, 2),
            ]
        )
    )
    assert sorted(result["neighbor_ids"][0].as_py()) == [0, 1, 2]
    assert not list(task(iter([make_point_batch(0, 0, 2)])))
    with pytest.raises(ValueError, match="equally long"):
        list(task(iter([make_point_batch(0, 5, 2), make_point_batch(5, 5, 3)])))
