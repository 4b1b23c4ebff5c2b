"""DuckDB reference queries for the expected output of the tuning experiments."""

from vicinage.plans.inputs_sql import (
    ERROR_METRICS,
    PROFILES,
    RANK_MEAN,
    SALES,
    class_scores,
    holdouts,
    sampling_hash,
    knn_subquery,
    majority_vote,
)

FEATURE_ABLATION = f"""
WITH {SALES}, {holdouts("sales")},
masks AS (
    SELECT n::INTEGER AS left_out, list_transform(range(1, 8), lambda i: (i != n)::DOUBLE) AS w
    FROM range(8) t(n)),
found AS {knn_subquery("(FROM test, masks)", "train", 105, per="left_out, q.id", weights="w")},
pairs AS (SELECT left_out, id, label, {RANK_MEAN} AS predicted FROM found GROUP BY ALL)
SELECT left_out, n_test, mae, mape
FROM (FROM runs, masks)
LEFT JOIN (SELECT left_out, {ERROR_METRICS} FROM pairs GROUP BY 1) USING (left_out)"""

COMPARE_WEIGHT_PROFILES = f"""
WITH {SALES}, {PROFILES}, {holdouts("sales")},
ways(averaging) AS (VALUES ('plain'), ('rank')),
found AS {knn_subquery("(FROM test, profiles)", "train", 105, per="profile_name, q.id", weights="weights")},
pairs AS (
    SELECT profile_name, averaging, id, label,
        if(averaging = 'rank', {RANK_MEAN}, avg(value)) AS predicted
    FROM found, ways GROUP BY profile_name, averaging, id, label),
errors AS (SELECT profile_name, averaging, {ERROR_METRICS} FROM pairs GROUP BY ALL)
SELECT profile_name, averaging, n_test, mae, mape
FROM (FROM runs, profiles, ways) LEFT JOIN errors USING (profile_name, averaging)"""

LEARNING_CURVE = f"""
WITH {SALES}, {holdouts("sales")},
steps AS (SELECT unnest([1, 2, 4, 8, 16, 32]) AS one_in),
thinned AS (FROM train, steps WHERE {sampling_hash(1)} / 4294967296 < 1 / one_in),
asking AS (FROM test, steps),
found AS {knn_subquery("asking", "thinned", 105, on="q.one_in = p.one_in", per="q.one_in, q.id")},
pairs AS (SELECT one_in, id, label, {RANK_MEAN} AS predicted FROM found GROUP BY ALL)
SELECT one_in, (SELECT count(*) FROM thinned WHERE one_in = s.one_in) AS n_train, n_test, mae, mape
FROM (FROM runs, steps) s
LEFT JOIN (SELECT one_in, {ERROR_METRICS} FROM pairs GROUP BY 1) USING (one_in)"""

CROSS_VALIDATE_K = f"""
WITH {SALES},
ks AS (SELECT unnest([5, 10, 15, 50, 105]) AS k),
folded AS (SELECT id, label, f, {sampling_hash(0)} % 5 AS fold FROM sales),
tested AS (
    FROM folded q ANTI JOIN folded p ON q.label = p.label AND q.f = p.f AND q.fold != p.fold),
found AS {knn_subquery("tested", "folded", 105, on="q.fold != p.fold")},
pairs AS (
    SELECT k, id, label, {RANK_MEAN} AS predicted
    FROM (SELECT * REPLACE (least(m, k) AS m) FROM found JOIN ks ON r <= k) GROUP BY ALL)
SELECT k, count(id) AS n_test, {ERROR_METRICS} FROM ks LEFT JOIN pairs USING (k) GROUP BY k"""

SWEEP_VOTE_K = f"""
WITH {SALES}, {holdouts("banded")},
ks AS (SELECT k::INTEGER AS grp FROM range(5, 51, 5) t(k)),
found AS (FROM {knn_subquery("test", "train", 50)} JOIN ks ON r <= grp),
pairs AS {majority_vote("found", "grp, id, label")}, {class_scores("pairs")}
SELECT grp AS k, n_test, macro_recall, micro_precision, f1
FROM (FROM runs, ks) LEFT JOIN scores USING (grp)"""

BACKTEST_BY_MONTH = f"""
WITH {SALES},
dated AS (SELECT id, label, f, date_trunc('month', sold_at)::DATE AS sale_month FROM sales),
found AS {knn_subquery("dated", "dated", 105, on="p.sale_month < q.sale_month")},
pairs AS (SELECT sale_month, id, label, {RANK_MEAN} AS predicted FROM found GROUP BY ALL)
SELECT sale_month, (SELECT count(*) FROM dated WHERE sale_month < pairs.sale_month) AS n_train,
    count(*) AS n_test, {ERROR_METRICS}, sum(predicted) / sum(label) AS price_ratio
FROM pairs GROUP BY sale_month"""

LEAVE_ONE_OUT_CONFUSION = f"""
WITH {SALES}
SELECT label AS expected_band, predicted AS predicted_band, count(*) AS n_points,
    count(*) / sum(count(*)) OVER (PARTITION BY label) AS band_share
FROM {majority_vote(knn_subquery("banded", "banded", 50, on="q.id != p.id"), "id, label")}
GROUP BY label, predicted"""
