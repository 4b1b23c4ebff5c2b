"""DuckDB reference queries for the expected output of the listing jobs."""

from vicinage.plans.inputs_sql import (
    CATEGORIES,
    CONVERTED_FIELDS,
    FIELD_POSITIONS,
    FIELDS,
    LISTINGS,
    band,
    feature_ranges,
    knn_subquery,
    pearson,
    price_in_bounds,
    scaled_points,
)

CAST_NUMERIC = f"""
WITH {LISTINGS}
FROM (SELECT listing_id, price, model_year, odometer FROM offers) WHERE COLUMNS(*) NOT NULL"""

ENCODE_ORDINAL = f"""
WITH {LISTINGS}
FROM (SELECT listing_id, {", ".join(CATEGORIES)} FROM offers) WHERE COLUMNS(*) NOT NULL"""

FILTER_OUTLIERS = f"WITH {LISTINGS} SELECT listing_id, price FROM priced"

_CATEGORY_VALUES = " UNION ".join(
    f"SELECT listing_id, '{name}' AS field_name, coalesce({name}, '') AS category FROM listings"
    for name in CATEGORIES
)
UNKNOWN_CATEGORIES = f"""
WITH unlisted AS (
    SELECT *, count(*) OVER (PARTITION BY listing_id) AS n_unknown
    FROM ({_CATEGORY_VALUES}) ANTI JOIN category_codes USING (field_name, category))
SELECT field_name, category AS raw_value, count(*) AS n_listings,
    count(*) FILTER (n_unknown = 1) AS n_sole
FROM unlisted GROUP BY ALL"""

FILTER_OUTLIERS_BY_MODEL = f"""
WITH {LISTINGS},
quartiles AS (
    SELECT make, model_name, list(price ORDER BY price)[(count(*) + 3) // 4] AS q1,
        list(price ORDER BY price)[(3 * count(*) + 3) // 4] AS q3
    FROM priced GROUP BY make, model_name)
SELECT listing_id, price, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM priced JOIN quartiles USING (make, model_name)
WHERE price < low_fence OR price > high_fence"""

_SAME_VALUES = " AND ".join(
    f"u.{name} IS NOT DISTINCT FROM l.{name}" for name in FIELD_POSITIONS
)
SUBTRACT_ROWS = f"""
SELECT update_id, listing_id, price FROM listing_updates u
WHERE change_kind = 'upsert' AND NOT EXISTS (FROM listings l WHERE {_SAME_VALUES})"""

WRITE_RESULTS_CSV = f"""
WITH {LISTINGS}
SELECT listing_id, nullif(make, '') AS make, nullif(model_name, '') AS model_name, price
FROM offers"""

LATEST_UPDATES = """
latest AS (
    FROM listing_updates WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY listing_id ORDER BY changed_at DESC, update_id DESC) = 1)"""

MERGE_LISTING_UPDATES = f"""
WITH {LATEST_UPDATES}
SELECT listing_id, market_id, make, model_name, {FIELDS}, update_id AS last_update_id
FROM latest WHERE change_kind = 'upsert'
UNION
SELECT listing_id, market_id, make, model_name, {FIELDS}, NULL
FROM listings ANTI JOIN latest USING (listing_id)"""

BUCKET_EQUAL_WIDTH = f"""
WITH {LISTINGS}
SELECT market_id, band, 1e3 + 19900 * band AS band_low, count(*) AS n_listings,
    count(*) / sum(count(*)) OVER (PARTITION BY market_id) AS market_share
FROM (SELECT market_id, {band("price")} AS band FROM priced) GROUP BY market_id, band"""

GROUP_MODE = f"""
WITH {LISTINGS},
counts AS (
    SELECT coalesce(make, '') AS make, coalesce(model_name, '') AS model_name,
        {band("price")} AS band, count(*) AS n
    FROM priced GROUP BY ALL)
SELECT make, model_name, first(band ORDER BY n DESC, band) AS mode_band, max(n) AS n_mode,
    sum(n)::BIGINT AS n_listings
FROM counts GROUP BY ALL"""

PEARSON_CORR = f"""
WITH {LISTINGS},
centred AS (
    SELECT coalesce(make, '') AS make, odometer, price,
        odometer - avg(odometer) OVER () AS dx, price - avg(price) OVER () AS dy
    FROM priced WHERE odometer NOT NULL)
SELECT make, count(*) AS n_listings, {pearson("odometer", "price")} AS r_own,
    sum(dx * dy) / nullif(sqrt(sum(dx * dx)) * sqrt(sum(dy * dy)), 0) AS r_overall
FROM centred GROUP BY make"""

_FEATURES = list(FIELD_POSITIONS)[1:]
_BLANK_COUNT = " + ".join(
    f"(coalesce(t.{name}, '') = '')::INTEGER" for name in _FEATURES
)
FILL_MISSING_FIELDS = f"""
WITH typed AS (
    SELECT listing_id, {CONVERTED_FIELDS}, {_BLANK_COUNT} AS n_blank FROM (SELECT DISTINCT * FROM listings) t),
usable AS (
    SELECT *, list_transform([{", ".join(_FEATURES)}], lambda x: (x NOT NULL)::INTEGER) AS w
    FROM typed WHERE {price_in_bounds("price")} AND list_sum(w) = 7 - n_blank AND n_blank < 7),
donors AS (FROM usable WHERE n_blank = 0),
points AS {scaled_points("donors", feature_ranges("donors"), "listing_id")},
asking AS (
    SELECT id, w, list_transform(f, lambda x: coalesce(x, 0)) AS f
    FROM {scaled_points("usable", feature_ranges("donors"), "listing_id")} JOIN usable ON id = listing_id
    WHERE n_blank > 0),
found AS (
    FROM {knn_subquery("asking", "points", 50, weights="q.w")} JOIN donors ON neighbor = listing_id),
counted AS (
    SELECT id, name, x, count(*) AS n
    FROM (UNPIVOT (SELECT id, {FIELDS} FROM found) ON {FIELDS} INTO NAME name VALUE x)
    GROUP BY ALL),
summed AS (
    SELECT id, name, sum(x * n) / sum(n) AS mean, first(x ORDER BY n DESC, x)::INTEGER AS winner
    FROM counted GROUP BY ALL),
guesses AS (
    SELECT id, map(list(name), list(mean)) AS means, map(list(name), list(winner)) AS winners
    FROM summed GROUP BY id)
SELECT listing_id, price, coalesce(model_year, means['model_year']) AS model_year,
    coalesce(vehicle_condition, winners['vehicle_condition']) AS condition_code,
    coalesce(cylinders, winners['cylinders']) AS cylinders_code,
    coalesce(fuel, winners['fuel']) AS fuel_code, coalesce(odometer, means['odometer']) AS odometer,
    coalesce(title_status, winners['title_status']) AS title_code,
    coalesce(transmission, winners['transmission']) AS transmission_code, n_blank
FROM usable LEFT JOIN guesses ON id = listing_id"""
