"""Cluster points by their features: k-means, and selection of prototypes that cover all points."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    bit_xor,
    col,
    count,
    get,
    lit,
    rint,
    struct,
    transform,
    xxhash64,
)

from vicinage.functions.vectors import distance, elements
from vicinage.operators.knn import IDS_AND_DISTANCES
from vicinage.operators.neighbors import NeighborIndex
from vicinage.sources.folders import materialize


class Cluster(NamedTuple):
    n_points: int
    mean_label: float | None
    centre: Sequence[float]


def k_means(
    points: DataFrame,
    id_column: str,
    label_column: str,
    initial_centroids: Sequence[Sequence[float]],
    max_iterations: int = 20,
) -> list[Cluster]:
    """Run Lloyd's algorithm from the given centroids. Ties go to the earlier centroid.

    Each iteration is one aggregation that returns a row per cluster. The algorithm converges when
    membership stops changing, as detected by each cluster's count and id checksum. An empty cluster
    keeps its previous centroid.
    """
    clusters = [Cluster(0, None, centroid) for centroid in initial_centroids]
    if not clusters:
        return clusters
    points = materialize(
        points.select(xxhash64(id_column).alias("mark"), label_column, "features")
    )
    n_dims = len(initial_centroids[0])
    cluster_id = (array_position("distances", array_min("distances")) - 1).alias(
        "number"
    )
    aggregates = (
        count("*").alias("n_points"),
        avg(label_column).alias("mean_label"),
        array(*map(avg, elements("features", n_dims))).alias("centre"),
        bit_xor("mark").alias("checksum"),
    )
    membership = None
    for _ in range(max_iterations):
        distances = array(
            *(distance("features", cluster.centre, n_dims) for cluster in clusters)
        )
        rows = (
            points.withColumn("distances", distances)
            .groupBy(cluster_id)
            .agg(*aggregates)
            .collect()
        )
        clusters = [Cluster(0, None, cluster.centre) for cluster in clusters]
        for row in rows:
            clusters[row.number] = Cluster(row.n_points, row.mean_label, row.centre)
        previous = membership
        membership = {(row.number, row.n_points, row.checksum) for row in rows}
        if membership == previous:
            break
    return clusters


def choose_prototypes(
    points: DataFrame, id_column: str, reach: float, spacing: float
) -> DataFrame:
    """Assign each point a prototype within ``reach``, adding ``prototype_id`` and ``distance``.

    Prototypes are input points more than ``spacing`` apart. Each pass takes the most central point
    of every grid cell as a candidate, selects the candidates with the lowest id within ``spacing``,
    and assigns every point within ``reach`` of one. One pass is nearly always enough. Remaining
    points are beyond ``reach`` of all prototypes so far, so further passes over only those points
    preserve the spacing.
    """
    if not 0 <= spacing <= reach or reach <= 0:
        raise ValueError("reach must be positive and spacing no greater")
    cell_size = reach / 2
    cell_key = xxhash64(transform("features", lambda x: rint(x / cell_size)))
    centre_distance = aggregate(
        "features",
        lit(0.0),
        lambda acc, x: acc + F.abs(x / cell_size - rint(x / cell_size)),
    )
    most_central = F.min(struct(centre_distance, id_column, "features")).alias(
        "nominee"
    )
    assignment = {
        "prototype_id": get("neighbor_ids", 0),
        "distance": get("distances", 0),
    }
    assigned, unassigned = [], points
    while not assigned or not unassigned.isEmpty():
        candidates = unassigned.groupBy(cell_key).agg(most_central)
        candidates = materialize(
            candidates.select(f"nominee.{id_column}", "nominee.features")
        )
        neighborhoods = NeighborIndex(candidates, id_column).within(candidates, spacing)
        prototypes = NeighborIndex(
            materialize(neighborhoods.filter(f"lowest_id = {id_column}")), id_column
        )
        matches = prototypes.nearest(
            unassigned, 1, lists=IDS_AND_DISTANCES, summary=assignment
        )
        matches = materialize(matches)
        assigned.append(matches.filter(col("distance") <= reach))
        unassigned = matches.filter(col("distance") > reach).select(points.columns)
    return reduce(DataFrame.unionByName, assigned)
