"""DuckDB reference queries for the appraisal jobs."""

from vicinage.plans.inputs_sql import (
    CONVERTED_FIELDS,
    ERROR_METRICS,
    FIELDS,
    LINE_POINTS,
    QUOTES,
    RANK_MEAN,
    band,
    class_scores,
    complete,
    feature_ranges,
    knn_subquery,
    price_in_bounds,
    scaled_points,
)

_BY_APPRAISER = f"(SELECT appraiser, count(*) AS n_quotes, {ERROR_METRICS} FROM scorable GROUP BY 1)"

MEAN_ABS_ERROR = f"WITH {QUOTES} SELECT appraiser, mae FROM {_BY_APPRAISER}"

MEAN_ABS_PCT_ERROR = f"WITH {QUOTES} SELECT appraiser, mape FROM {_BY_APPRAISER}"

REGRESSION_ERRORS = f"""
WITH {QUOTES}
SELECT 'territory' AS grain, appraiser, territory, count(*) AS n_quotes, {ERROR_METRICS}
FROM scorable LEFT JOIN markets USING (market_id) GROUP BY appraiser, territory
UNION ALL SELECT 'appraiser', appraiser, NULL, n_quotes, mae, mape FROM {_BY_APPRAISER}
UNION ALL SELECT 'total', NULL, NULL, count(*), {ERROR_METRICS} FROM scorable HAVING count(*) > 0"""

_SCORED_BANDS = f"""{QUOTES},
pairs AS (
    SELECT appraiser AS grp, {band("asking_price")} AS label, {band("quoted_price")} AS predicted
    FROM quotes WHERE {price_in_bounds("asking_price")} AND {price_in_bounds("quoted_price")}),
{class_scores("pairs")}"""

CLASS_COUNTS = f"WITH {_SCORED_BANDS} SELECT * RENAME (grp AS appraiser, class AS band) FROM counts"

CLASSIFICATION_REPORT = f"""
WITH {_SCORED_BANDS} SELECT * RENAME (grp AS appraiser, n AS n_quotes) FROM scores"""

RECALL = f"SELECT appraiser, macro_recall, compat_recall FROM ({CLASSIFICATION_REPORT})"

PRECISION = f"SELECT appraiser, micro_precision, compat_precision FROM ({CLASSIFICATION_REPORT})"

_LATEST_QUOTES = f"""{QUOTES},
pairs AS (
    SELECT deal_id, appraiser, final_price AS label, predicted
    FROM deals JOIN quotes USING (listing_id) WHERE quoted_at <= closed_at
    QUALIFY row_number() OVER (
        PARTITION BY deal_id, appraiser ORDER BY quoted_at DESC, quote_id DESC) = 1)"""

SCORE_QUOTES_ON_DEALS = f"""
WITH {_LATEST_QUOTES}
SELECT appraiser, count(*) AS n_deals, {ERROR_METRICS} FROM pairs GROUP BY appraiser"""

COMPARE_WITH_APPRAISERS = f"""
WITH {_LATEST_QUOTES}, {LINE_POINTS},
states AS (
    SELECT listing_id, changed_at, update_id, {FIELDS}
    FROM listing_updates WHERE change_kind = 'upsert'
    UNION ALL SELECT listing_id, '-infinity'::TIMESTAMP, 0, {FIELDS} FROM listings),
sold AS (
    SELECT deal_id, {CONVERTED_FIELDS} FROM deals JOIN states t USING (listing_id)
    WHERE changed_at <= closed_at
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY changed_at DESC, update_id DESC) = 1),
readable AS (FROM sold WHERE model_year NOT NULL AND odometer NOT NULL),
asking AS (FROM {scaled_points("readable", feature_ranges("kept"), "deal_id")} WHERE {complete("f")}),
priced AS (SELECT id, {RANK_MEAN} AS model FROM {knn_subquery("asking", "points", 105)} GROUP BY id),
misses AS (
    SELECT appraiser, label, abs(model - label) AS ours,
        if(model NOT NULL, abs(predicted - label), NULL) AS theirs
    FROM pairs LEFT JOIN priced ON id = deal_id)
SELECT appraiser, count(*) AS n_deals, count(ours) AS n_priced,
    avg(theirs) AS appraiser_mae, avg(ours) AS model_mae,
    100 * avg(theirs / label) AS appraiser_mape, 100 * avg(ours / label) AS model_mape
FROM misses GROUP BY appraiser"""
