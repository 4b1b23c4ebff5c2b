"""DuckDB reference queries for the final output of the request and sales streaming jobs."""

from vicinage.plans.inputs_sql import (
    GUIDES,
    RANK_MEAN,
    REQUESTS,
    SALES,
    knn_subquery,
    pearson,
)

STREAM_PRICE_REQUESTS = f"""
WITH {REQUESTS},
prices AS (SELECT id, {RANK_MEAN} AS predicted FROM {knn_subquery("requests", "sales", 105)} GROUP BY id)
SELECT DISTINCT request_id, if(predicted IS NULL, 'refused', 'priced') AS outcome, predicted
FROM price_requests LEFT JOIN prices ON request_id = id"""

STREAM_FEATURE_STATISTICS = f"""
WITH {SALES}
SELECT i::INTEGER AS feature_no, count(*) AS n_points, min(f[i]) AS lowest, max(f[i]) AS highest,
    avg(f[i]) AS mean_value, {pearson("f[i]", "label")} AS pearson_r
FROM sales, range(1, 8) t(i) GROUP BY i"""

STREAM_GUIDE_NEIGHBORS = f"""
WITH {SALES}, {GUIDES},
asking AS (FROM guides, (SELECT DISTINCT market_id FROM sales))
SELECT id AS guide_id, market_id, r AS neighbor_rank, neighbor AS point_id, d AS distance,
    value AS price
FROM {knn_subquery("asking", "sales", 105, on="q.market_id = p.market_id", per="q.id, q.market_id")}"""
