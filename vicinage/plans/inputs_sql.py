"""Building blocks of the DuckDB statements: the usable rows of each table, and brute-force search.

The statements sort every candidate of every query. They exist to check the jobs on small tables,
and share no code with them. Each block is one or more entries of a WITH clause.
"""

from __future__ import annotations

CATEGORIES = ("vehicle_condition", "cylinders", "fuel", "title_status", "transmission")
FIELD_POSITIONS = {
    "price": 5,
    "model_year": 6,
    "vehicle_condition": 9,
    "cylinders": 10,
    "fuel": 11,
    "odometer": 12,
    "title_status": 13,
    "transmission": 14,
}
FIELDS = ", ".join(FIELD_POSITIONS)


def number(text: str) -> str:
    pattern = r"[ \t-\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t-\r]*"
    value = f"try_cast(regexp_extract({text}, '^{pattern}$', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def code(field: str) -> str:
    entry = f"field_name = '{field}' AND category = t.{field}"
    return f"(SELECT code FROM category_codes WHERE {entry})"


def price_in_bounds(price: str) -> str:
    return f"{price} > 1000 AND {price} < 200000"


def band(price: str) -> str:
    return f"floor(({price} - 1000) / 19900)::INTEGER"


def complete(vector: str, width: int = 7) -> str:
    finite = f"list_filter({vector}, lambda x: isfinite(x))"
    return f"len({vector}) = {width} AND len({finite}) = {width}"


def sampling_hash(draw: str | int, row_id: str = "id", seed: int = 42) -> str:
    return f"('0x' || md5('{seed}:' || {draw} || ':' || {row_id})[:8])::BIGINT"


def pearson(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def correlation_weights(transform: str = "") -> str:
    correlations = (pearson(f"f[{i}]", "label") for i in range(1, 8))
    each = (f"coalesce({transform}(round({r}, 6)), 0)" for r in correlations)
    return f"[{', '.join(each)}]"


def distance(
    first: str, second: str, weights: str | None = None, width: int = 7
) -> str:
    gaps = [f"({first}[{i}] - {second}[{i}])" for i in range(1, width + 1)]
    factors = [f" * {weights}[{i}]" if weights else "" for i in range(1, width + 1)]
    total = " + ".join(f"{gap} * {gap}{factor}" for gap, factor in zip(gaps, factors))
    if weights:
        return f"CASE WHEN {total} < 0 THEN 'NaN'::DOUBLE ELSE sqrt({total}) END"
    return f"sqrt({total})"


def knn_subquery(
    queries: str,
    points: str,
    k: str | int,
    *,
    on: str = "true",
    per: str = "q.id",
    weights: str | None = None,
    width: int = 7,
) -> str:
    """Queries q beside their k nearest points p: ``neighbor, value, distance``, rank r of m."""
    return f"""(
    SELECT q.*, p.id AS neighbor, p.label AS value, {distance("q.f", "p.f", weights, width)} AS d,
        (row_number() OVER (PARTITION BY {per} ORDER BY d, p.id))::INTEGER AS r,
        least({k}, count(*) OVER (PARTITION BY {per})) AS m
    FROM {queries} q JOIN {points} p ON {on}
    QUALIFY r <= m)"""


def scaled_points(records: str, ranges: str, row_id: str) -> str:
    """Points from records, for each row of a table with the ends y0, y1, o0 and o1."""
    return f"""(
    SELECT s.*, {row_id} AS id, price AS label, [
        if(y0 = y1, 0, (model_year - y0) / (y1 - y0)), vehicle_condition / 5, cylinders / 2, fuel,
        if(o0 = o1, 0, (odometer - o0) / (o1 - o0)), title_status / 2, transmission] AS f
    FROM {records}, {ranges} s)"""


def feature_ranges(records: str) -> str:
    return f"""(SELECT min(model_year) AS y0, max(model_year) AS y1,
        min(odometer) AS o0, max(odometer) AS o1 FROM {records})"""


def holdouts(points: str, test_rows: int = 1000, runs: int = 1) -> str:
    """``runs``, and ``train`` and ``test`` with the points of each run."""
    return f"""
drawn AS (
    SELECT id, label, f, run::INTEGER AS run,
        count(*) OVER (PARTITION BY run) AS n,
        {sampling_hash("run")} / 4294967296 < least({test_rows} / n, 0.2) AS held
    FROM {points}, range({runs}) t(run)),
train AS (FROM drawn WHERE NOT held),
test AS (FROM drawn ANTI JOIN train USING (run, label, f) WHERE held),
runs AS (
    SELECT t.run::INTEGER AS run, (SELECT count(*) FROM train WHERE run = t.run) AS n_train,
        (SELECT count(*) FROM test WHERE run = t.run) AS n_test
    FROM range({runs}) t(run))"""


def majority_vote(neighbors: str, per: str) -> str:
    """The most frequent value of each group as ``predicted``, with its ``share``."""
    return f"""(
    SELECT {per}, value::INTEGER AS predicted,
        count(*) / sum(count(*)) OVER (PARTITION BY {per}) AS share
    FROM {neighbors} GROUP BY {per}, value
    QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY count(*) DESC, value) = 1)"""


def class_scores(pairs: str) -> str:
    """``counts`` by ``grp`` and class, and ``scores`` by ``grp``, for label and predicted."""
    return f"""
counts AS (
    SELECT grp, class, sum(e)::BIGINT AS n_expected, sum(p)::BIGINT AS n_predicted,
        sum(hit)::BIGINT AS n_correct
    FROM (
        SELECT grp, label AS class, 1 AS e, 0 AS p, (label = predicted)::INTEGER AS hit FROM {pairs}
        UNION ALL SELECT grp, predicted, 0, 1, 0 FROM {pairs})
    GROUP BY ALL),
rates AS (
    SELECT grp, sum(n_expected)::BIGINT AS n,
        avg(n_correct / nullif(n_expected, 0)) AS r, sum(n_correct) / sum(n_expected) AS p,
        avg((n_predicted >= n_expected)::DOUBLE) FILTER (n_expected > 0) AS cr,
        sum(n_correct) / nullif(sum(n_predicted) FILTER (class < m), 0) AS cp
    FROM (SELECT *, count(*) FILTER (n_correct > 0) OVER (PARTITION BY grp) AS m FROM counts)
    GROUP BY grp),
scores AS (
    SELECT grp, n, r AS macro_recall, p AS micro_precision,
        if(r * p = 0, 0, 2 / (1 / r + 1 / p)) AS f1,
        cr AS compat_recall, cp AS compat_precision,
        if(cr * cp = 0, 0, 2 / (1 / cr + 1 / cp)) AS compat_f1
    FROM rates)"""


RANK_MEAN = "sum(value * (m - r + 1)) / sum(m - r + 1)"
ERROR_METRICS = """avg(abs(label - predicted)) AS mae,
    100 * avg(abs(label - predicted) / nullif(label, 0)) AS mape"""
CONVERTED_FIELDS = ", ".join(
    f"{code(name) if name in CATEGORIES else number(f't.{name}')} AS {name}"
    for name in FIELD_POSITIONS
)
IS_CLEAN = " AND ".join(
    [price_in_bounds("price"), *(f"{name} NOT NULL" for name in FIELD_POSITIONS)]
)
SPLIT_FIELDS = ", ".join(
    f"parts[{place + 1}] AS {name}" for name, place in FIELD_POSITIONS.items()
)

LINES = f"""
texts AS (
    SELECT line_id, market_id, file_name, len(parts) AS n_fields, {SPLIT_FIELDS}
    FROM (SELECT *, string_split(line_text, ',') AS parts FROM listing_lines)),
typed AS (SELECT line_id, file_name, n_fields, {CONVERTED_FIELDS} FROM texts t),
parsed AS (FROM typed WHERE price NOT NULL AND model_year NOT NULL AND odometer NOT NULL),
kept AS (FROM parsed WHERE {IS_CLEAN})"""

LINE_POINTS = f"""{LINES},
points AS {scaled_points("kept", feature_ranges("kept"), "line_id")}"""

LISTINGS = f"""
offers AS (
    SELECT listing_id, market_id, make, model_name, {CONVERTED_FIELDS}
    FROM (SELECT DISTINCT * FROM listings) t),
priced AS (FROM offers WHERE {price_in_bounds("price")})"""

SALES = f"""
sales AS (
    SELECT point_id AS id, price AS label, features AS f, market_id, sold_at
    FROM vehicle_points WHERE {price_in_bounds("price")} AND {complete("features")}),
banded AS (SELECT id, {band("label")} AS label, f FROM sales)"""

REQUESTS = f"""{SALES},
requests AS (
    SELECT DISTINCT request_id AS id, features AS f, market_id, requested_at
    FROM price_requests WHERE {complete("features")})"""

GUIDES = f"""
guides AS (SELECT guide_id AS id, features AS f FROM guide_points WHERE {complete("features")})"""

PROFILES = f"profiles AS (FROM weight_profiles WHERE {complete('weights')})"

QUOTES = f"""
quotes AS (
    SELECT DISTINCT *, asking_price AS label, quoted_price AS predicted
    FROM price_quotes WHERE isfinite(quoted_price)),
scorable AS (FROM quotes WHERE isfinite(label)),
deals AS (SELECT DISTINCT * FROM closed_deals WHERE {price_in_bounds("final_price")})"""
