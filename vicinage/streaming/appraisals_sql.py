"""DuckDB reference queries for the final output of the quote and deal streaming jobs."""

from vicinage.plans.inputs_sql import ERROR_METRICS, QUOTES

STREAM_ROLLING_ERRORS = f"""
WITH {QUOTES}
SELECT quoted_at::DATE - age::INTEGER AS window_start, appraiser, count(*) AS n_quotes, {ERROR_METRICS}
FROM scorable, range(7) t(age) WHERE quoted_at NOT NULL GROUP BY 1, 2"""

STREAM_MATCH_DEALS = f"""
WITH {QUOTES}
SELECT quote_id, deal_id, listing_id, final_price AS expected, predicted
FROM quotes JOIN deals USING (listing_id)
WHERE closed_at BETWEEN quoted_at AND quoted_at + INTERVAL 30 DAYS"""
