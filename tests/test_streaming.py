"""Streaming results are independent of micro-batch boundaries, arrival order and restarts."""

import shutil
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_rows
from tests.tables import connect, write_tables
from tests.test_jobs_against_sql import JOBS, get_reference_sql
from vicinage.session import session_settings
from vicinage.sources.stored import VersionedTable

STREAMED_TABLES = {
    "stream_clean_records": ["listing_lines"],
    "stream_upsert_listings": ["listing_updates"],
    "stream_price_requests": ["price_requests"],
    "stream_feature_statistics": ["vehicle_points"],
    "stream_guide_neighbors": ["vehicle_points"],
    "stream_rolling_errors": ["price_quotes"],
    "stream_match_deals": ["price_quotes", "closed_deals"],
}


class LandingZone:
    """A copy of a data folder in which the selected tables are delivered incrementally."""

    def __init__(self, source, folder, tables):
        self.folder, self.deliveries = folder, 0
        self.rows = {name: pq.read_table(f"{source}/{name}.parquet") for name in tables}
        ignore_streamed = shutil.ignore_patterns(
            *(f"{name}.parquet" for name in tables)
        )
        shutil.copytree(source, folder, ignore=ignore_streamed)
        for name in tables:
            (folder / f"{name}.parquet").mkdir()

    def deliver(self, batch_index, num_batches):
        self.deliveries += 1
        for name, table in self.rows.items():
            path = (
                self.folder / f"{name}.parquet" / f"delivery-{self.deliveries}.parquet"
            )
            pq.write_table(
                table.take(np.arange(batch_index, len(table), num_batches)), path
            )


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_output_is_exactly_once_across_crash_and_restarts(
    spark, folders, tmp_path, monkeypatch, name
):
    landing = LandingZone(folders["awkward"], tmp_path / "data", STREAMED_TABLES[name])

    def run_job():
        return JOBS[name](
            spark, str(landing.folder), output=f"{tmp_path}/out", files_per_batch=1
        )

    def write_then_crash(table, df, version, kind, original=VersionedTable._write):
        original(table, df, version, kind)
        if version == 1:
            raise RuntimeError("stopped between the write and the record of progress")

    assert run_job().collect() == []
    landing.deliver(2, 3)
    landing.deliver(0, 3)
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "_write", write_then_crash)
        with pytest.raises(StreamingQueryException, match="stopped between"):
            run_job()
    landing.deliver(1, 3)
    expected = connect(folders["awkward"]).sql(get_reference_sql(name)).fetchall()
    assert expected
    assert_same_rows(run_job().collect(), expected)
    assert_same_rows(run_job().collect(), expected)


@pytest.mark.parametrize(
    ("name", "rows_per_event"),
    [
        ("stream_price_requests", 1),
        ("stream_rolling_errors", 7),
        ("stream_match_deals", 1),
    ],
)
def test_drops_only_events_older_than_watermark(spark, tmp_path, name, rows_per_event):
    on_time = datetime(2024, 6, 1)
    events = list(
        enumerate([on_time, on_time - timedelta(20), on_time - timedelta(200)])
    )
    (tmp_path / "all").mkdir()
    source = write_tables(
        tmp_path / "all",
        price_requests=[(i, 1, time, time, None) for i, time in events],
        price_quotes=[(i, i, 1, "a", time, time, 5e3, 6e3) for i, time in events],
        closed_deals=[(i, i, time, time, 5e3) for i, time in events],
    )
    landing = LandingZone(source, tmp_path / "data", STREAMED_TABLES[name])
    counts = []
    for batch_index in range(3):
        landing.deliver(batch_index, 3)
        options = {"output": str(tmp_path / "out"), "lateness": "30 days"}
        counts.append(JOBS[name](spark, str(landing.folder), **options).count())
    assert counts == [rows_per_event, 2 * rows_per_event, 2 * rows_per_event]


def test_deal_matching_spreads_hot_key_across_tasks_and_uses_rocksdb(spark, tmp_path):
    day = datetime(2024, 6, 1)
    folder = write_tables(
        tmp_path,
        price_quotes=[
            (n, n if n % 3 else 0, 1, "a", day, day, 5e3, 6e3) for n in range(9000)
        ],
        closed_deals=[(n, n, day, day, 5e3) for n in range(9000)],
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        matches_df = JOBS["stream_match_deals"](
            spark, folder, output=str(tmp_path / "out")
        )
    rows_per_file = [
        row["count"]
        for row in matches_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_file) == 9000 and max(rows_per_file) < 1.7 * 9000 / 8
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "out/progress/offsets/0").read_text()
    )
