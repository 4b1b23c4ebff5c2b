"""DuckDB reference queries for the end-to-end evaluation jobs."""

from vicinage.plans.inputs_sql import (
    ERROR_METRICS,
    LINE_POINTS,
    LINES,
    RANK_MEAN,
    band,
    class_scores,
    correlation_weights,
    feature_ranges,
    holdouts,
    sampling_hash,
    knn_subquery,
    scaled_points,
    majority_vote,
)

_PAIRS = f"""{LINE_POINTS}, {holdouts("points")},
pairs AS (
    SELECT id, label, {RANK_MEAN} AS predicted FROM {knn_subquery("test", "train", 105)} GROUP BY ALL)"""

EVALUATE_REGRESSION = f"""
WITH {_PAIRS}
SELECT n_train, n_test, mae, mape FROM runs, (SELECT {ERROR_METRICS} FROM pairs)"""

PREDICTION_PAIRS = f"""
WITH {_PAIRS}
SELECT id AS line_id, label AS expected, predicted FROM test LEFT JOIN pairs USING (id, label)"""

EVALUATE_CLASSIFICATION = f"""
WITH {LINE_POINTS},
banded AS (SELECT id, {band("label")} AS label, f FROM points), {holdouts("banded", 100)},
pairs AS (SELECT 0 AS grp, * FROM {majority_vote(knn_subquery("test", "train", 50), "id, label")}),
{class_scores("pairs")}
SELECT n_train, n_test, scores.* EXCLUDE (grp, n) FROM runs LEFT JOIN scores ON run = grp"""

SWEEP_K = f"""
WITH {LINE_POINTS}, {holdouts("points", runs=11)},
found AS {knn_subquery("test", "train", "50 + 55 * q.run", on="q.run = p.run", per="q.run, q.id")},
pairs AS (SELECT run, id, label, {RANK_MEAN} AS predicted FROM found GROUP BY ALL)
SELECT 50 + 55 * run AS k, n_train, n_test, mae, mape
FROM runs LEFT JOIN (SELECT run, {ERROR_METRICS} FROM pairs GROUP BY run) USING (run)"""

_SCHEMES = """['No Weights', 'Positional Weight', 'Correlation Weight',
    'Correlation & Positional Weight']"""

COMPARE_WEIGHTINGS = f"""
WITH {LINE_POINTS}, {holdouts("points", runs=12)},
fitted AS (
    SELECT run, round(sqrt(count(*))) AS k,
        if(run % 4 < 2, repeat([1e0], 7), {correlation_weights()}) AS w
    FROM train GROUP BY run),
asking AS (FROM test JOIN fitted USING (run)),
found AS {knn_subquery("asking", "train", "q.k", on="q.run = p.run", per="q.run, q.id", weights="q.w")},
pairs AS (
    SELECT run, id, label, if(run % 2 = 1, {RANK_MEAN}, avg(value)) AS predicted
    FROM found GROUP BY run, id, label)
SELECT run // 4 AS trial, {_SCHEMES}[run % 4 + 1] AS scheme,
    round(sqrt(n_train))::INTEGER AS k, n_train, n_test, mae, mape
FROM runs LEFT JOIN (SELECT run, {ERROR_METRICS} FROM pairs GROUP BY run) USING (run)"""

SWEEP_K_RESTART = f"""
WITH {LINE_POINTS}, {holdouts("points", runs=3)},
ks AS (SELECT k::INTEGER AS k FROM range(5, 16) t(k)),
found AS {knn_subquery("test", "train", 15, on="q.run = p.run", per="q.run, q.id")},
pairs AS (
    SELECT run, k, id, label, {RANK_MEAN} AS predicted
    FROM (SELECT * REPLACE (least(m, k) AS m) FROM found JOIN ks ON r <= k) GROUP BY ALL)
SELECT run AS trial, k, n_test, mae, mape
FROM (FROM runs, ks) LEFT JOIN (SELECT run, k, {ERROR_METRICS} FROM pairs GROUP BY ALL) USING (run, k)"""

COMPARE_SCALINGS = f"""
WITH {LINE_POINTS}, {holdouts("points")},
sorted AS (
    SELECT list(model_year ORDER BY model_year) AS y, list(odometer ORDER BY odometer) AS o,
        (count(*) + 99) // 100 AS low, (99 * count(*) + 99) // 100 AS high
    FROM kept),
scalings AS (
    SELECT 'kept' AS scaling, * FROM {feature_ranges("kept")}
    UNION ALL SELECT 'parsed', * FROM {feature_ranges("parsed")}
    UNION ALL SELECT 'trimmed', y[low], y[high], o[low], o[high] FROM sorted),
rescaled AS {scaled_points("kept", "scalings", "line_id")},
asking AS (FROM rescaled SEMI JOIN test USING (id)),
known AS (FROM rescaled SEMI JOIN train USING (id)),
found AS {knn_subquery("asking", "known", 105, on="q.scaling = p.scaling", per="q.scaling, q.id")},
pairs AS (SELECT scaling, id, label, {RANK_MEAN} AS predicted FROM found GROUP BY ALL)
SELECT scaling, n_test, mae, mape
FROM (FROM runs, scalings)
LEFT JOIN (SELECT scaling, {ERROR_METRICS} FROM pairs GROUP BY ALL) USING (scaling)"""

_IS_HELD_OUT = f"{sampling_hash('run', seed=7)} / 4294967296 < least(1000 / count(*) OVER (PARTITION BY run), 0.2)"
_SEARCH_KEYS = "q.run, weighted, q.id"
TUNE_REGRESSION = f"""
WITH {LINES},
bounded AS (FROM kept WHERE price > 2000 AND price < 100000),
points AS (SELECT id, label, f, 0 AS run FROM {scaled_points("bounded", feature_ranges("bounded"), "line_id")}),
outermost AS (SELECT *, {_IS_HELD_OUT} AS held FROM points),
again AS (SELECT id, label, f, unnest([1, 2, 3]) AS run FROM outermost WHERE NOT held),
drawn AS (FROM outermost UNION ALL SELECT *, {_IS_HELD_OUT} FROM again),
train AS (FROM drawn WHERE NOT held),
test AS (FROM drawn ANTI JOIN train USING (run, label, f) WHERE held),
fitted AS (
    SELECT run, 0 AS weighted, repeat([1e0], 7) AS w FROM train GROUP BY run
    UNION ALL SELECT run, 1, {correlation_weights()} FROM train GROUP BY run),
asking AS (FROM test JOIN fitted USING (run)),
found AS {knn_subquery("asking", "train", 600, on="q.run = p.run", per=_SEARCH_KEYS, weights="w")},
grid AS (FROM range(4) a(s), unnest(range(5, 16) || range(50, 601, 55)) b(k)),
pairs AS (
    SELECT run, s, k, label,
        sum(value * if(s % 2 = 1, 2 * (k - r + 1) / (k + 1), 1)) / k AS predicted
    FROM found JOIN grid ON weighted = s // 2 AND r <= k GROUP BY run, s, k, id, label),
errors AS (SELECT run, s, k, {ERROR_METRICS} FROM pairs GROUP BY ALL),
reported AS (
    SELECT unnest([1, 2, 3]) AS run, s, k FROM grid
    UNION ALL (
        SELECT 0, s, k FROM errors WHERE run > 0 GROUP BY s, k
        ORDER BY round(avg(mae), 4), k, s LIMIT 1))
SELECT run AS trial, {_SCHEMES}[s + 1] AS scheme, k::INTEGER AS k,
    (SELECT count(*) FROM train WHERE run = reported.run) AS n_train,
    (SELECT count(*) FROM test WHERE run = reported.run) AS n_test, mae, mape
FROM reported LEFT JOIN errors USING (run, s, k)"""
