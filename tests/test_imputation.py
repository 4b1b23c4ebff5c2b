"""Test the neighbor searches used to impute missing values."""

from pyspark.sql.functions import col

from vicinage.operators import imputation
from vicinage.operators.cleaning import names
from vicinage.operators.neighbors import NeighborIndex
from vicinage.vehicles import VEHICLE


def test_index_contains_each_donor_once_and_ignores_imputed_feature(spark, monkeypatch):
    indexes, features = [], names(VEHICLE.features)

    def capture_index(*args, **kwargs):
        indexes.append(NeighborIndex(*args, **kwargs))
        return indexes[-1]

    monkeypatch.setattr(imputation, "NeighborIndex", capture_index)
    donors = spark.range(20, numPartitions=1).withColumns(
        {n: col("id") % 2 for n in features}
    )
    imputation.impute_missing_features(donors.limit(0), donors, "id", VEHICLE, 3)
    assert [index.points.count() for index in indexes] == [20] * len(features)
    for position, index in enumerate(indexes):
        assert {row.features[position] for row in index.points.collect()} == {0.0}
