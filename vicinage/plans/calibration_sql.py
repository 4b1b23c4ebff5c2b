"""DuckDB reference queries for the calibration jobs."""

from vicinage.plans.inputs_sql import RANK_MEAN, REQUESTS, knn_subquery

CALIBRATE_PRICES = f"""
WITH {REQUESTS},
ratios AS (
    SELECT market_id, label / ({RANK_MEAN}) AS ratio
    FROM {knn_subquery("sales", "sales", 105, on="q.label != p.label OR q.f != p.f")}
    GROUP BY id, label, market_id),
markets AS (
    SELECT market_id, list(ratio ORDER BY ratio) AS own FROM ratios
    GROUP BY market_id HAVING count(*) >= 19),
priced AS (SELECT id, {RANK_MEAN} AS predicted FROM {knn_subquery("requests", "sales", 105)} GROUP BY id),
chosen AS (
    SELECT id, predicted, coalesce(own, every, []) AS used, len(used) AS n,
        if(n >= 19, predicted, NULL) AS base
    FROM (FROM requests, (SELECT list(ratio ORDER BY ratio) AS every FROM ratios))
    LEFT JOIN priced USING (id) LEFT JOIN markets USING (market_id))
SELECT id AS request_id, predicted, n AS n_ratios, base * used[(n + 1) // 20] AS low_price,
    base * used[(n + 1) // 2] AS corrected_price, base * used[(19 * n + 38) // 20] AS high_price
FROM chosen"""

FEATURE_PRICE_CURVES = f"""
WITH {REQUESTS},
levels AS (
    SELECT i::INTEGER AS feature_no, j::INTEGER AS level_no,
        j / [10, 5, 2, 1, 10, 2, 1][i] AS feature_value
    FROM range(1, 8) a(i), range(11) b(j) WHERE feature_value <= 1),
moved AS (
    SELECT id, feature_no, level_no,
        f[:feature_no - 1] || [feature_value] || f[feature_no + 1:] AS f
    FROM requests, levels),
priced AS (
    SELECT feature_no, level_no, {RANK_MEAN} AS predicted
    FROM {knn_subquery("moved", "sales", 105, per="q.id, feature_no, level_no")} GROUP BY id, 1, 2),
unchanged AS (SELECT {RANK_MEAN} AS predicted FROM {knn_subquery("requests", "sales", 105)} GROUP BY id)
SELECT feature_no, level_no, feature_value, (SELECT count(*) FROM requests) AS n_requests,
    avg(predicted) AS mean_price, mean_price / (SELECT avg(predicted) FROM unchanged) AS price_ratio
FROM levels LEFT JOIN priced USING (feature_no, level_no) GROUP BY 1, 2, 3"""
