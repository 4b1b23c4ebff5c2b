"""DuckDB reference queries for the archive profiling jobs."""

from vicinage.plans.inputs_sql import SALES, knn_subquery, pearson

COLUMN_MEANS = f"""
WITH {SALES}
SELECT market_id, count(*) AS n_points, avg(label) AS mean_price,
    [{", ".join(f"avg(f[{i}])" for i in range(1, 8))}] AS mean_features
FROM sales GROUP BY market_id"""

FEATURE_CORRELATIONS = f"""
WITH {SALES},
numbered AS (SELECT i::INTEGER AS i, j::INTEGER AS j FROM range(8) a(i), range(8) b(j) WHERE i < j)
SELECT i AS first_no, j AS second_no, count(v) AS n_points,
    {pearson("v[i + 1]", "v[j + 1]")} AS pearson_r
FROM numbered LEFT JOIN (SELECT [label] || f AS v FROM sales) ON true GROUP BY i, j"""

_KNN_EDGES = f"links AS {knn_subquery('sales', 'sales', 10, on='q.id != p.id')}"

KNN_GRAPH = f"""
WITH {SALES}, {_KNN_EDGES}
SELECT a.id AS point_id, a.r AS neighbor_rank, a.neighbor AS neighbor_id, a.d AS distance,
    b.id NOT NULL AS is_mutual
FROM links a LEFT JOIN links b ON a.id = b.neighbor AND a.neighbor = b.id"""

ISOLATED_POINTS = f"""
WITH {SALES}, {_KNN_EDGES}
SELECT (row_number() OVER (ORDER BY d DESC, id))::INTEGER AS isolation_rank, id AS point_id,
    d AS isolation_distance, label AS price
FROM links WHERE r = 10 QUALIFY isolation_rank <= 100"""
