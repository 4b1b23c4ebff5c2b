"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, min_by, xxhash64

from vicinage.operators.joins import null_safe_join
from vicinage.sources.folders import materialize, output_folder
from vicinage.sources.stored import overwrite_table


def connected_components(
    links: DataFrame, max_local_links: int = 1_000_000
) -> DataFrame:
    """Return ``node, component, size`` for every node in a two-column edge list.

    Each component is labelled with its lowest node id; a self-loop only declares the node. In each
    round, every node picks the lowest-hashed of itself and its neighbours, using a new seed, and
    nodes with the same pick are merged. This shrinks the graph by a constant factor regardless of
    its diameter. Once at most ``max_local_links`` edges remain, a single task processes them.
    """
    links = materialize(
        links.toDF("a", "b").selectExpr("bigint(a) AS a", "bigint(b) AS b")
    )
    contractions = []
    while not contractions or links.count() > max_local_links:
        candidates = links.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, choice)"
        )
        parent = min_by("choice", xxhash64(lit(len(contractions)), "choice")).alias(
            "parent"
        )
        contractions.append(materialize(candidates.groupBy("node").agg(parent)))
        for endpoint in ("a", "b"):
            parents = contractions[-1].toDF(endpoint, "parent")
            links = (
                null_safe_join(links, parents, [endpoint])
                .drop(endpoint)
                .withColumnRenamed("parent", endpoint)
            )
        links = links.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        # Unlike a checkpoint, writing a table also resets the size estimates that joins inflate.
        links = overwrite_table(
            links.distinct(), output_folder(links.sparkSession, None, "links")
        )

    roots = links.groupBy().applyInArrow(
        _find_remaining_roots, "node bigint, root bigint"
    )
    for contraction in reversed(contractions):
        joined = null_safe_join(
            contraction, roots.toDF("parent", "root"), ["parent"], "left"
        )
        roots = joined.select("node", coalesce("root", "parent").alias("root"))
    roots = materialize(roots)
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return null_safe_join(roots, components, ["root"]).drop("root")


def _find_remaining_roots(links: pa.Table) -> pa.Table:
    """Find each node's root by union-find with path compression, merging into the lower root."""
    nodes, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return pa.table({"node": nodes, "root": nodes[root]})
