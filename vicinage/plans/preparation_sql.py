"""DuckDB reference queries for the expected output of the preparation jobs."""

from vicinage.plans.inputs_sql import FIELDS, LINE_POINTS, LINES, band, sampling_hash

FIT_RANGES = f"WITH {LINES}\n" + "\nUNION ALL ".join(
    f"""SELECT '{scope}' AS line_scope, '{name}' AS field_name, count(*) AS n_lines,
    min({name}) AS lowest, max({name}) AS highest FROM {scope}"""
    for scope in ("parsed", "kept")
    for name in ("price", "model_year", "odometer")
)

MINMAX_SCALE = f"""
WITH {LINE_POINTS}
SELECT id AS line_id, label AS price, {band("label")} AS band, f AS features FROM points"""

HOLDOUT_SPLIT = f"""
WITH {LINES},
drawn AS (
    SELECT *, {sampling_hash(0, "line_id")} / 4294967296 < least(1000 / count(*) OVER (), 0.2) AS held
    FROM kept)
SELECT line_id, CASE WHEN NOT held THEN 'train'
    WHEN bool_and(held) OVER (PARTITION BY {FIELDS}) THEN 'test' ELSE 'dropped' END AS split_role
FROM drawn"""
