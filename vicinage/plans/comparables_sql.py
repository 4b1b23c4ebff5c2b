"""DuckDB reference queries for the comparable sales jobs."""

from vicinage.plans.inputs_sql import (
    GUIDES,
    PROFILES,
    REQUESTS,
    complete,
    correlation_weights,
    distance,
    knn_subquery,
)

_NEIGHBOR_COLUMNS = (
    "id AS request_id, r AS neighbor_rank, neighbor AS point_id, d AS distance"
)

KNN_JOIN = f"WITH {REQUESTS} SELECT {_NEIGHBOR_COLUMNS}, value AS price FROM {knn_subquery('requests', 'sales', 105)}"

KNN_JOIN_WEIGHTED = f"""
WITH {REQUESTS}, {PROFILES},
asking AS (FROM requests, profiles WHERE list_min(weights) >= 0)
SELECT profile_name, {_NEIGHBOR_COLUMNS}
FROM {knn_subquery("asking", "sales", 10, per="profile_name, q.id", weights="weights")}"""

_RECENT_SALE_CONDITION = """q.market_id = p.market_id
    AND sold_at < requested_at AND sold_at >= requested_at - INTERVAL 90 DAYS"""
KNN_JOIN_AS_OF = f"""
WITH {REQUESTS} SELECT {_NEIGHBOR_COLUMNS}, value AS price FROM {knn_subquery("requests", "sales", 10, on=_RECENT_SALE_CONDITION)}"""

PAIRWISE_DISTANCE = f"""
WITH {GUIDES}, {PROFILES}
SELECT id AS guide_id, point_id, profile_name, {distance("f", "features")} AS distance,
    {distance("f", "features", "weights")} AS weighted_distance
FROM guides, vehicle_points, profiles WHERE {complete("features")}"""

PAIRWISE_WEIGHTED_DISTANCE = f"""
WITH {REQUESTS}, {GUIDES}
SELECT g.id AS guide_id, q.id AS request_id, {distance("g.f", "q.f", "w")} AS weighted_distance
FROM guides g, requests q, (SELECT {correlation_weights()} AS w FROM sales)"""

RADIUS_NEIGHBORS = f"""
WITH {REQUESTS}
SELECT q.id AS request_id, count(label) AS n_close, avg(label) AS mean_price,
    min(label) AS lowest_price, max(label) AS highest_price
FROM requests q LEFT JOIN sales p ON {distance("q.f", "p.f")} <= 1 / 30 GROUP BY q.id"""

NEIGHBOR_INFLUENCE = f"""
WITH {REQUESTS}
SELECT sales.id AS point_id, count(r) AS n_requests,
    coalesce(sum((m - r + 1) / (m * (m + 1) / 2)), 0) AS total_weight, min(r) AS best_rank
FROM sales LEFT JOIN {knn_subquery("requests", "sales", 105)} ON sales.id = neighbor GROUP BY sales.id"""

REFRESH_NEIGHBORS = f"""
WITH {REQUESTS},
known AS (FROM sales WHERE sold_at < '2024-10-01'),
live AS (FROM sales WHERE sold_at >= '2024-02-01'),
first_lists AS (SELECT id, neighbor, true AS listed FROM {knn_subquery("requests", "known", 10)})
SELECT {_NEIGHBOR_COLUMNS}, listed IS NULL AS is_new
FROM {knn_subquery("requests", "live", 10)} LEFT JOIN first_lists USING (id, neighbor)"""
