"""Used-vehicle domain definitions: record layout, price bounds, price bands and defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from vicinage.functions.numbers import equal_width_band, is_finite
from vicinage.functions.vectors import is_complete
from vicinage.operators.cleaning import Field, RecordSpec

# Field positions in a crawled line, the valid categories in encoding order, and the price bounds.
VEHICLE = RecordSpec(
    label=Field("price", 5),
    features=(
        Field("model_year", 6),
        Field.ordinal(
            "vehicle_condition",
            9,
            "new",
            "like new",
            "excellent",
            "good",
            "fair",
            "salvage",
        ),
        Field.ordinal("cylinders", 10, "4 cylinders", "6 cylinders", "8 cylinders"),
        Field.ordinal("fuel", 11, "gas", "diesel"),
        Field("odometer", 12),
        Field.ordinal("title_status", 13, "clean", "rebuilt", "salvage"),
        Field.ordinal("transmission", 14, "automatic", "manual"),
    ),
    floor=1000.0,
    ceiling=200000.0,
)
# Non-feature fields of a crawled line, and the total number of fields per line.
DESCRIPTIVE_FIELDS = (Field("market_name", 3), Field("make", 7), Field("model_name", 8))
LINE_FIELD_COUNT = 21
# Maps each categorical field to the name of its encoded column.
CODE_COLUMNS = {
    "vehicle_condition": "condition_code",
    "cylinders": "cylinders_code",
    "fuel": "fuel_code",
    "title_status": "title_code",
    "transmission": "transmission_code",
}

FEATURE_COUNT = len(VEHICLE.features)
PRICE_BANDS = 10
# Default neighbor counts for price regression and price band classification.
PRICE_K = 105
VOTE_K = 50
CHANGE_KINDS = ("upsert", "delete")


def price_band(column: str = "price", bands: int = PRICE_BANDS) -> Column:
    return equal_width_band(column, VEHICLE.floor, VEHICLE.ceiling, bands)


def has_all_features() -> Column:
    return is_complete("features", FEATURE_COUNT)


def is_usable_sale() -> Column:
    """Check that a sale is a valid neighbor: its price is in bounds and no feature is missing."""
    return VEHICLE.in_bounds() & has_all_features()


def is_scorable_quote() -> Column:
    return is_finite("asking_price") & is_finite("quoted_price")


def is_valid_update() -> Column:
    return coalesce(col("change_kind").isin(*CHANGE_KINDS), lit(False))
