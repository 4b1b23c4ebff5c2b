"""Impute missing feature values from the nearest complete records."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    transform,
    when,
)

from vicinage.functions.lists import plain_mean, vote
from vicinage.operators.cleaning import RecordSpec, names
from vicinage.operators.neighbors import NeighborIndex
from vicinage.operators.scaling import as_ranges, fit_ranges, minmax_scale


def impute_missing_features(
    incomplete_df: DataFrame,
    donors_df: DataFrame,
    id_column: str,
    spec: RecordSpec,
    k: int,
) -> DataFrame:
    """Impute each null feature with the mean of the k nearest donors, or their vote if categorical.

    Distances use only a record's non-null features, min-max scaled to the donors' ranges. One
    search runs per feature, using the donors' values of that feature as labels.
    """
    feature_names = names(spec.features)
    ranges = as_ranges(fit_ranges(donors_df, names(spec.fitted)).collect())
    points_df, queries_df = (
        minmax_scale(df, spec, ranges) for df in (donors_df, incomplete_df)
    )
    n_donors = donors_df.count()

    def impute_feature(feature_idx: int) -> DataFrame:
        name = feature_names[feature_idx]
        agg_fn = plain_mean if spec.features[feature_idx].codes is None else vote
        # Zero out this feature: no query has it, so partitioning on it would scatter neighbours.
        masked_features = transform(
            "features", lambda x, i: when(i == feature_idx, 0.0).otherwise(x)
        )
        index = NeighborIndex(
            points_df.withColumn("features", masked_features),
            id_column,
            name,
            size=n_donors,
        )
        missing_df = queries_df.filter(isnull(name)).select(
            id_column, masked_features.alias("features")
        )
        non_null_mask = transform("features", lambda x: isnotnull(x).cast("double"))
        summary = {name: agg_fn("labels")}
        return index.nearest(
            missing_df, k, weights=non_null_mask, lists=["labels"], summary=summary
        )

    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    estimates_df = reduce(union, map(impute_feature, range(len(feature_names))))
    imputed_struct = struct(*(F.max(name).alias(name) for name in feature_names))
    imputed_df = estimates_df.groupBy(id_column).agg(imputed_struct.alias("guesses"))
    joined_df = incomplete_df.join(imputed_df, id_column, "left")
    filled_columns = {
        name: coalesce(name, col("guesses")[name]) for name in feature_names
    }
    return joined_df.withColumns(filled_columns).drop("guesses")
