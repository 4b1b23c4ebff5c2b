"""DuckDB reference queries for the final output of the listing streaming jobs."""

from vicinage.plans.inputs_sql import CATEGORIES, LINES
from vicinage.plans.listings_sql import LATEST_UPDATES

STREAM_CLEAN_RECORDS = f"""
WITH {LINES}
SELECT line_id, file_name, price, model_year, odometer, [{", ".join(CATEGORIES)}] AS codes
FROM kept"""

STREAM_UPSERT_LISTINGS = f"""
WITH {LATEST_UPDATES}
SELECT listing_id, update_id AS last_update_id, changed_at, change_kind = 'upsert' AS is_live,
    if(is_live, market_id, NULL) AS market_id, if(is_live, price, NULL) AS price
FROM latest"""
