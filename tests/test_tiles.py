"""Tests for salting the queries routed to a cell, where each salt replicates the cell."""

from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from vicinage.operators.neighbors import NeighborIndex
from vicinage.session import session_settings


def test_extra_shuffle_partitions_do_not_increase_wide_vector_replication(spark):
    vector = array(*(F.hash("id", lit(i)) / 2**31 for i in range(24)))
    points_df = spark.range(400, numPartitions=2).withColumn("features", vector)
    probes_df = points_df.selectExpr("0L AS cell", "named_struct('k', 11) AS probe")
    with session_settings(
        spark, {"spark.vicinage.cores": "4", "spark.vicinage.tasks": "200"}
    ):
        plan = NeighborIndex(points_df, "id")._cells_for(11)._plan_tiles(probes_df)
    assert plan["salts"].to_pylist() == [4]
