"""Size limits for the neighbour search. They affect the execution plan, never the results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from vicinage.session import task_count


class Limits(NamedTuple):
    """Each can be set on the session as ``spark.vicinage.<name>``.

    broadcast_bytes: the largest table of points, queries or answers that is sent to every executor.
    sample_bytes: the largest sample from which cell borders are drawn; it bounds their number.
    cell_points: the points that a cell should hold, for k up to about 100.
    task_bytes: the most points in one task at a time. Its answers may take four times that.
    scan_probes: the most distinct queries that may each meet every block of a large table.
    tasks: the number of tasks that keeps the cluster busy.
    cores: the number that run at once. It counts where every further task costs a copy of data.
    """

    broadcast_bytes: int = 32 << 20
    sample_bytes: int = 256 << 20
    cell_points: int = 50_000
    task_bytes: int = 48 << 20
    scan_probes: int = 30_000
    tasks: int = 0
    cores: int = 0

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        defaults = cls(
            tasks=task_count(spark), cores=spark.sparkContext.defaultParallelism
        )
        return cls._make(
            int(spark.conf.get(f"spark.vicinage.{name}", str(default)))
            for name, default in defaults._asdict().items()
        )
