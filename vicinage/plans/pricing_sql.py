"""DuckDB reference queries for the expected output of the pricing jobs."""

from vicinage.plans.inputs_sql import (
    GUIDES,
    IS_CLEAN,
    LINE_POINTS,
    LISTINGS,
    RANK_MEAN,
    REQUESTS,
    SALES,
    complete,
    correlation_weights,
    feature_ranges,
    knn_subquery,
    scaled_points,
    majority_vote,
)

_COUNT_AND_DEFAULT_K = "count(*) AS n_points, round(sqrt(count(*)))::INTEGER AS k"

DEFAULT_K = f"WITH {SALES} SELECT {_COUNT_AND_DEFAULT_K} FROM sales"

KNN_REGRESS = f"""
WITH {REQUESTS},
asking AS (FROM requests, (SELECT {_COUNT_AND_DEFAULT_K} FROM sales))
SELECT id AS request_id, k, avg(value) AS predicted
FROM asking LEFT JOIN {knn_subquery("asking", "sales", "k")} USING (id, k) GROUP BY id, k"""

KNN_REGRESS_RANK = f"""
WITH {REQUESTS},
found AS (
    SELECT id, m, {RANK_MEAN} AS predicted, list(value ORDER BY value) AS prices
    FROM {knn_subquery("requests", "sales", 105)} GROUP BY id, m)
SELECT id AS request_id, predicted, prices[(m + 9) // 10] AS low_price,
    prices[(m + 1) // 2] AS median_price, prices[(9 * m + 9) // 10] AS high_price
FROM requests LEFT JOIN found USING (id)"""

_WEIGHTED = f"""{REQUESTS},
asking AS (FROM requests, (SELECT {_COUNT_AND_DEFAULT_K}, {correlation_weights("abs")} AS w FROM sales)),
found AS (FROM requests LEFT JOIN {knn_subquery("asking", "sales", "k", weights="w")} USING (id))"""

KNN_REGRESS_CORR = f"""
WITH {_WEIGHTED} SELECT id AS request_id, avg(value) AS predicted FROM found GROUP BY id"""

KNN_REGRESS_CORR_RANK = f"""
WITH {_WEIGHTED} SELECT id AS request_id, {RANK_MEAN} AS predicted FROM found GROUP BY id"""

KNN_REGRESS_ABS_CORR = f"""
WITH {REQUESTS},
asking AS (FROM requests, (SELECT {correlation_weights("abs")} AS w FROM sales))
SELECT id AS request_id, avg(value) AS predicted_mean, {RANK_MEAN} AS predicted_rank
FROM requests LEFT JOIN {knn_subquery("asking", "sales", 105, weights="w")} USING (id) GROUP BY id"""

KNN_CLASSIFY = f"""
WITH {REQUESTS}
SELECT id AS request_id, predicted AS predicted_band, share AS vote_share
FROM requests LEFT JOIN {majority_vote(knn_subquery("requests", "banded", 50), "id")} USING (id)"""

KNN_REGRESS_BY_MARKET = f"""
WITH {REQUESTS},
asking AS (
    FROM requests LEFT JOIN (SELECT market_id, {_COUNT_AND_DEFAULT_K} FROM sales GROUP BY 1) USING (market_id)),
found AS {knn_subquery("asking", "sales", "k", on="q.market_id = p.market_id")}
SELECT id AS request_id, coalesce(n_points, 0) AS n_points, coalesce(k, 0) AS k, predicted
FROM asking LEFT JOIN (SELECT id, {RANK_MEAN} AS predicted FROM found GROUP BY id) USING (id)"""

KNN_REGRESS_PARTIAL = f"""
WITH {SALES},
asking AS (
    SELECT DISTINCT request_id AS id, len(list_filter(features, lambda x: isfinite(x))) AS n_known,
        list_transform(features, lambda x: if(isfinite(x), x, 0)) AS f,
        list_transform(features, lambda x: if(isfinite(x), 1, 0)) AS w
    FROM price_requests WHERE len(features) = 7 AND n_known BETWEEN 1 AND 6)
SELECT id AS request_id, n_known::INTEGER AS n_known, {RANK_MEAN} AS predicted
FROM asking LEFT JOIN {knn_subquery("asking", "sales", 105, weights="w")} USING (id, n_known)
GROUP BY ALL"""

PRICE_LISTINGS = f"""
WITH {LINE_POINTS}, {LISTINGS},
readable AS (FROM offers WHERE model_year NOT NULL AND odometer NOT NULL),
asking AS (FROM {scaled_points("readable", feature_ranges("kept"), "listing_id")} WHERE {complete("f")})
SELECT listing_id, {RANK_MEAN} AS predicted
FROM offers LEFT JOIN {knn_subquery("asking", "points", 105)} ON listing_id = id GROUP BY listing_id"""

FIND_BARGAINS = f"""
WITH {LISTINGS},
clean AS (FROM offers WHERE {IS_CLEAN}),
points AS {scaled_points("clean", feature_ranges("clean"), "listing_id")}
SELECT id AS listing_id, label AS price, {RANK_MEAN} AS predicted
FROM {knn_subquery("points", "points", 105, on="q.label != p.label OR q.f != p.f")}
GROUP BY id, label HAVING label < predicted / 2"""

_SAME_TERRITORY_AND_MONTH = "q.territory = p.territory AND q.sale_month = p.sale_month"
MONTHLY_PRICE_GUIDE = f"""
WITH {SALES}, {GUIDES},
placed AS (
    SELECT *, date_trunc('month', sold_at)::DATE AS sale_month
    FROM sales JOIN markets USING (market_id)),
asking AS (FROM guides, (SELECT territory, sale_month, {_COUNT_AND_DEFAULT_K} FROM placed GROUP BY 1, 2))
SELECT id AS guide_id, territory, sale_month, n_points, k, {RANK_MEAN} AS predicted
FROM {knn_subquery("asking", "placed", "k", on=_SAME_TERRITORY_AND_MONTH, per="q.id, q.territory, q.sale_month")}
GROUP BY ALL"""
