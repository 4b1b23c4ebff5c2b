"""DuckDB reference queries for the ingest jobs."""

from vicinage.plans.inputs_sql import CATEGORIES, FIELDS, LINES, price_in_bounds

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'
SCAN_QUOTED = f"""
WITH cut AS (
    SELECT line_id, list_transform(
        regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1),
        lambda x: nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')) AS f
    FROM listing_lines WHERE regexp_matches(line_text || ',', '^(?:{_FIELD_PATTERN}){{15}}'))
SELECT line_id, f[4] AS market_name, f[6] AS price, f[7] AS model_year, f[8] AS make,
    f[9] AS model_name, f[10] AS vehicle_condition, f[11] AS cylinders, f[12] AS fuel,
    f[13] AS odometer, f[14] AS title_status, f[15] AS transmission
FROM cut WHERE f[6] IS DISTINCT FROM 'price'"""

PROJECT_FIELDS = f"WITH {LINES} SELECT line_id, {FIELDS} FROM texts"

CLEAN_RECORDS = f"""
WITH {LINES}
SELECT line_id, price, model_year, vehicle_condition AS condition_code, cylinders AS cylinders_code,
    fuel AS fuel_code, odometer, title_status AS title_code, transmission AS transmission_code
FROM kept"""

_REJECTION_CASES = " ".join(
    f"WHEN {name} IS NULL THEN '{name}'"
    for name in ("price", "model_year", "odometer", *CATEGORIES)
)
AUDIT_REJECTED_LINES = f"""
WITH {LINES},
assessed AS (
    SELECT file_name, line_id, CASE WHEN n_fields < 15 THEN 'short' {_REJECTION_CASES}
        WHEN {price_in_bounds("price")} THEN 'kept' ELSE 'outlier' END AS outcome
    FROM typed)
SELECT file_name, outcome, count(*) AS n_lines,
    count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS file_share,
    min(line_id) AS first_line_id
FROM assessed GROUP BY file_name, outcome"""
