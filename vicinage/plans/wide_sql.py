"""DuckDB reference queries for the exact k-NN jobs on high-dimensional vectors."""

from vicinage.plans.inputs_sql import complete, holdouts, knn_subquery, majority_vote

_VECTORS = f"""
vectors AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS f
    FROM embeddings WHERE {complete("embedding", 64)})"""

KNN_JOIN_WIDE = f"""
WITH {_VECTORS}
SELECT id AS vec_id, r AS neighbor_rank, neighbor AS neighbor_id, d AS distance
FROM {knn_subquery("vectors", "vectors", 10, on="q.id != p.id", width=64)}"""

EVALUATE_WIDE_CLASSIFICATION = f"""
WITH {_VECTORS},
labelled AS (FROM vectors WHERE label NOT NULL), {holdouts("labelled", 100)}
SELECT id AS vec_id, label AS expected, predicted
FROM test LEFT JOIN {majority_vote(knn_subquery("test", "train", 50, width=64), "id")} USING (id)"""
