"""k-nearest-neighbour joins, regression and classification."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    array_union,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    nullifzero,
    posexplode,
    sort_array,
)

from vicinage.functions.lists import (
    plain_mean,
    rank_weighted_mean,
    label_fraction,
    vote,
)
from vicinage.operators.joins import null_safe_join
from vicinage.operators.neighbors import NeighborIndex, different
from vicinage.operators.statistics import correlation_weights
from vicinage.sources.folders import materialize

AVERAGING_METHODS = {"plain": plain_mean, "rank": rank_weighted_mean}
EXPLODED_COLUMN_NAMES = {
    "neighbor_ids": "neighbor_id",
    "distances": "distance",
    "labels": "neighbor_label",
}
IDS_AND_DISTANCES = ("neighbor_ids", "distances")


def default_k(n_points: int) -> int:
    """Return the square root of the number of points, rounded to the nearest integer."""
    return round(math.sqrt(n_points))


def knn_join(
    queries_df: DataFrame, index: NeighborIndex, k: int | Column, **options
) -> DataFrame:
    """Return one row per (query, neighbour). Options are passed to ``NeighborIndex.nearest``."""
    return explode_neighbors(index.nearest(queries_df, k, **options))


def explode_neighbors(neighbors_df: DataFrame) -> DataFrame:
    """Explode neighbour lists into one row per neighbour, with a 1-based ``neighbor_rank``."""
    list_columns = [
        name for name in EXPLODED_COLUMN_NAMES if name in neighbors_df.columns
    ]
    passthrough_columns = [
        name for name in neighbors_df.columns if name not in list_columns
    ]
    return neighbors_df.select(
        "*", posexplode(list_columns[0]).alias("place", "item")
    ).select(
        *passthrough_columns,
        (col("place") + 1).alias("neighbor_rank"),
        *(
            get(name, "place").alias(EXPLODED_COLUMN_NAMES[name])
            for name in list_columns
        ),
    )


def knn_self_join(
    points_df: DataFrame,
    id_column: str,
    k: int,
    *,
    label: str | None = None,
    lists: Sequence[str] = IDS_AND_DISTANCES,
) -> DataFrame:
    """Add lists of each point's k nearest other points, including its duplicates at distance 0.

    Searching for k + 1 and then dropping the self-match lets all duplicates share one search.
    """
    index = NeighborIndex(points_df, id_column, label)
    neighbors_df = index.nearest(
        points_df, k + 1, lists=list(dict.fromkeys(["neighbor_ids", *lists]))
    )
    neighbor_columns = (
        exclude_self_match(name, id_column, k).alias(name) for name in lists
    )
    return neighbors_df.select(*points_df.columns, *neighbor_columns)


def exclude_self_match(list_column: str, id_column: str, k: int) -> Column:
    """Drop the self-match from a list of k + 1 neighbours, or the last entry if there is none."""
    self_pos = coalesce(
        nullifzero(array_position("neighbor_ids", col(id_column))), lit(k + 1)
    )
    self_pos = self_pos.cast("int")
    return concat(
        F.slice(list_column, 1, self_pos - 1), F.slice(list_column, self_pos + 1, k)
    )


def build_index_excluding_duplicates(
    points_df: DataFrame, id_column: str, label: str
) -> tuple[DataFrame, NeighborIndex]:
    """Return the points and an index that excludes matches with identical label and features."""
    dedup_keys = [label, "features"]
    canonical_ids_df = points_df.groupBy(dedup_keys).agg(
        F.min(id_column).alias("original_id")
    )
    points_df = materialize(null_safe_join(points_df, canonical_ids_df, dedup_keys))
    return points_df, NeighborIndex(
        points_df, id_column, label, rules=[different("original_id")]
    )


def knn_graph(points_df: DataFrame, id_column: str, k: int) -> DataFrame:
    """Return the directed edges of the k-NN graph; ``is_mutual`` flags reciprocal edges."""
    edges_df = explode_neighbors(
        knn_self_join(points_df[id_column, "features"], id_column, k)
    )
    # Partition by pair to avoid skew: a pair has at most two edges, but in-degree is unbounded.
    endpoints = (id_column, "neighbor_id")
    pair_window = Window.partitionBy(least(*endpoints), greatest(*endpoints))
    return edges_df.drop("features").withColumn(
        "is_mutual", count("*").over(pair_window) == 2
    )


def refresh_neighbor_lists(
    lists: DataFrame,
    query_id: str,
    k: int,
    *,
    live: NeighborIndex,
    added: NeighborIndex,
    retired_ids: DataFrame,
) -> DataFrame:
    """Incrementally update stored ``neighbor_ids`` and ``distances``. The update is idempotent.

    ``live`` indexes all points after the change and ``added`` only the new ones. Queries that lost
    a neighbour are recomputed against ``live``; the rest search ``added`` and merge the results.
    """
    edges_df = lists.select(query_id, explode("neighbor_ids").alias("neighbor_id"))
    retired_df = retired_ids.toDF("neighbor_id").selectExpr(
        "bigint(neighbor_id) AS neighbor_id"
    )
    invalidated_df = null_safe_join(
        edges_df, retired_df, ["neighbor_id"], "left_semi"
    ).select(query_id)
    invalidated_df = invalidated_df.distinct().withColumn("bereft", lit(True))
    lists = materialize(lists.join(invalidated_df, query_id, "left"))
    query_columns = [
        name for name in lists.columns if name not in ("bereft", *IDS_AND_DISTANCES)
    ]

    recomputed_df = live.nearest(
        lists.filter("bereft").select(query_columns), k, lists=IDS_AND_DISTANCES
    )
    entries = arrays_zip("distances", "neighbor_ids")
    valid_df = lists.filter(isnull("bereft")).select(
        *query_columns, entries.alias("earlier")
    )
    merged_df = (
        added.nearest(valid_df, k, lists=IDS_AND_DISTANCES)
        .withColumn("best", F.slice(sort_array(array_union("earlier", entries)), 1, k))
        .select(*query_columns, "best.neighbor_ids", "best.distances")
    )
    return recomputed_df.unionByName(merged_df)


def knn_regress(
    queries_df: DataFrame,
    index: NeighborIndex,
    k: int | Column | None = None,
    *,
    averaging: str = "plain",
    compat: bool = False,
    **options,
) -> DataFrame:
    """Add ``predicted``: the ``plain`` or ``rank``-weighted mean label of the k nearest points.

    ``k`` defaults to the square root of the number of points. With fewer than k neighbours, the
    mean is over those available; ``compat`` zero-pads to k instead, matching legacy reports.
    """
    k = max(default_k(index.size), 1) if k is None else k
    if compat and not isinstance(k, int):
        raise ValueError("compat needs one k for all queries")
    source_column = "labels" if compat else f"{averaging}_mean"
    predicted = (
        AVERAGING_METHODS[averaging](source_column, k) if compat else col(source_column)
    )
    return index.nearest(
        queries_df,
        k,
        lists=[source_column],
        summary={"predicted": predicted},
        **options,
    )


def approx_knn_regress(
    queries_df: DataFrame,
    index: NeighborIndex,
    k: int,
    omitted_weight: float,
    **options,
) -> DataFrame:
    """Add ``predicted``: the rank-weighted k-NN mean with the lowest-weight ranks truncated.

    The last fraction s of the ranks carries s squared of the weight. The remaining neighbours are
    found exactly and keep their weights, so the estimate is deterministic.
    """
    if not 0 <= omitted_weight < 1:
        raise ValueError("omitted_weight must be at least 0 and below 1")
    search_k = math.ceil(k * (1 - math.sqrt(omitted_weight)))
    n_omitted = max(min(k, index.size) - search_k, 0)
    # Each rank's weight is its weight in the truncated list plus the number of omitted ranks.
    rank_mean_weight = (search_k + 1) / (search_k + 1 + 2 * n_omitted)
    predicted = rank_mean_weight * col("rank_mean") + (1 - rank_mean_weight) * col(
        "plain_mean"
    )
    predicted = least(greatest(predicted, array_min("labels")), array_max("labels"))
    lists = ["labels", "plain_mean", "rank_mean"]
    summary = {"predicted": predicted}
    return index.nearest(queries_df, search_k, lists=lists, summary=summary, **options)


def knn_classify(
    queries_df: DataFrame, index: NeighborIndex, k: int = 50, **options
) -> DataFrame:
    """Add ``predicted``, the most common class of the k nearest points, and its ``vote_share``."""
    predicted = vote("labels")
    summary = {
        "predicted": predicted,
        "vote_share": label_fraction("labels", predicted),
    }
    return index.nearest(queries_df, k, lists=["labels"], summary=summary, **options)


def label_correlations(
    index: NeighborIndex, *, signed: bool = False
) -> list[float] | None:
    """Return feature weights based on correlation with the label, or None for an empty index.

    With ``signed``, negatively correlated features get negative weights, so differences in them
    reduce the distance.
    """
    if not index.size:
        return None
    return (
        correlation_weights(index.points, "label", index.width, signed=signed)
        .first()
        .weights
    )
