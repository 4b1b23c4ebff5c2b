"""Helpers to query test data directories with DuckDB and generate small edge-case datasets."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vicinage.sources.tables import SCHEMAS
from vicinage.vehicles import VEHICLE

NAN, INF = math.nan, math.inf
CODES = [
    (f.name, category, code)
    for f in VEHICLE.categories
    for category, code in f.codes.items()
]


def connect(data_dir):
    """Return a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def write_tables(data_dir, **tables):
    """Write tables as Parquet. Omitted tables are empty, except for the default category codes."""
    tables = {"category_codes": CODES, **tables}
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), Path(data_dir, f"{name}.parquet")
        )
    return str(data_dir)


class EdgeCaseRows:
    """Generator of synthetic test rows with deliberately corrupted text and numbers.

    Every table is skewed, with one hot key holding a third of the rows. Values fall on bounds and
    band edges, ids are too large to represent exactly as doubles, and timestamps fall at midnight
    and within the daylight saving time transition.
    """

    BAD_NUMBERS = [
        "",
        "call",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1_000",
        "１２",
        "$85",
        ".",
    ]
    ODD_NUMBERS = [
        " 2014 ",
        "+2.014e3",
        "2014.",
        "\t20900\f",
        "1000",
        "200000",
        "-0",
        "1000.01",
    ]
    NAMES = [
        "Vexa",
        "vexa",
        "",
        " Vexa ",
        'A "B", c',
        "back\\slash",
        "two\nlines",
        "Cañada",
        None,
    ]
    PRICES = [None, NAN, INF, 0.0, -500.0, 1000.0, 200000.0, 20900.0, 199999.99, 1e12]

    def __init__(self, size, corruption_rate=0.06, seed=0):
        self.random = random.Random(seed)
        self.size = size
        self.dirt = corruption_rate
        self.ids = [
            2**60 + offset for offset in self.random.sample(range(2 * size), size)
        ]

    def sometimes(self, edge_cases, default):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < self.dirt
            else default
        )

    def hot(self, values):
        return values[0] if self.random.random() < 1 / 3 else self.random.choice(values)

    def time(self):
        day = datetime(2024, 3, 10) + timedelta(
            self.hot([0, -39, -38, -30, -9, 30, 90, 205, 238])
        )
        return day + timedelta(
            microseconds=self.random.choice([0, 0, -1, 1, 9_000_000_000])
        )

    def maybe_time(self):
        return self.sometimes([None, datetime(1969, 12, 31, 12)], self.time())

    def market(self):
        return self.sometimes([None, 99], self.hot([1, 2, 3, 4]))

    def price(self):
        return self.sometimes(self.PRICES, self.hot(range(2000, 90000, 700)) * 1.0)

    def features(self, num_features=7):
        vector = [
            self.random.randrange(3 if i else 30) / 30 for i in range(num_features)
        ]
        vector = self.hot([[0.0] * num_features, *[vector] * 50])
        vector = [
            self.sometimes([None, NAN, -INF, *[x] * 3 * num_features], x)
            for x in vector
        ]
        return self.sometimes(
            [None, [], vector[1:], [*vector, 0.0], [None] * num_features], vector
        )

    def vehicle(self):
        ranges = {
            "price": (1500, 60000, 900),
            "model_year": (2010, 2016),
            "odometer": (0, 90, 7),
        }
        fields = []
        for field in VEHICLE.fields:
            if field.codes:
                text = self.hot(list(field.codes))
                fields.append(
                    self.sometimes([text.title(), f"{text} ", "", None, text], text)
                )
            else:
                text = str(self.random.randrange(*ranges[field.name]))
                fields.append(
                    self.sometimes([*self.BAD_NUMBERS, *self.ODD_NUMBERS, None], text)
                )
        defaults = [
            "9000",
            "2014",
            "good",
            "6 cylinders",
            "gas",
            "35",
            "clean",
            "manual",
        ]
        return self.hot([defaults, *[fields] * 50])

    def line(self):
        price, year, *rest = (text or "" for text in self.vehicle())
        quoting_cases = [
            '"Falls, Upper"',
            '"a ""b"""',
            '"open',
            'in"side',
            '""',
            '"a"b',
        ]
        location = self.sometimes(quoting_cases, "Town")
        text = ",".join(
            ["1234567", "s", "u", location, "u", price, year, "m", "n", *rest, '"x, y']
        )
        header = "\N{BOM}id,a,b,c,d,price" + ",x" * 15
        return self.sometimes(["", header, text[:50], text[:-6]], text)

    def offer(self):
        return [
            self.market(),
            self.hot(self.NAMES),
            self.hot(self.NAMES[::4]),
            *self.vehicle(),
        ]

    def delivered(self, make_row):
        """Return one row per id plus duplicates, shuffled, with one row heavily duplicated."""
        rows = [(row_id, *make_row()) for row_id in self.ids]
        rows += self.random.sample(rows, self.size // 10) + rows[:1] * (self.size // 2)
        return self.random.sample(rows, len(rows))

    def tables(self):
        def pick_listing_id():
            return self.hot([*self.ids[:40], 7, 8])

        def make_unique_rows(make_row):
            return [(row_id, *make_row()) for row_id in self.ids]

        def make_update():
            operation = self.sometimes([None, "Upsert"], self.hot(["upsert", "delete"]))
            return pick_listing_id(), operation, self.time(), self.time(), *self.offer()

        def make_quote():
            keys = (
                self.sometimes([None], pick_listing_id()),
                self.market(),
                self.hot(self.NAMES),
            )
            return *keys, self.maybe_time(), self.time(), self.price(), self.price()

        def make_deal():
            return (
                self.sometimes([None], pick_listing_id()),
                self.maybe_time(),
                self.time(),
                self.price(),
            )

        def make_listing_line():
            return self.market(), self.hot("abc"), self.time(), self.line()

        def make_embedding():
            return self.features(64), self.sometimes([None], self.hot([3, -1, 0]))

        def make_sale():
            return self.market(), self.maybe_time(), self.price(), self.features()

        def make_request():
            return self.market(), self.maybe_time(), self.time(), self.features()

        weights = {
            "even": [1.0] * 7,
            'it\'s \\ "zero"': [0.0] * 7,
            "some": [0.0, 2.0, 0.0, 0.0, 0.5, 0.0, 1.0],
            "signed": [0.4, -0.4, 0.3, 0.1, -0.5, -0.1, 0.0],
            "negative": [-1.0] * 7,
            "short": [1.0] * 6,
            "holed": [1.0] * 6 + [NAN],
            "absent": None,
        }
        guide_vectors = [
            [0.0] * 7,
            [0.0] * 7,
            [0.5] + [0.03] * 6,
            [9.0] * 7,
            None,
            [NAN] * 7,
        ]
        return {
            "listing_lines": make_unique_rows(make_listing_line),
            "listings": self.delivered(lambda: (*self.offer(), self.maybe_time())),
            "listing_updates": self.delivered(make_update),
            "vehicle_points": make_unique_rows(make_sale),
            "price_requests": self.delivered(make_request),
            "price_quotes": self.delivered(make_quote),
            "closed_deals": self.delivered(make_deal),
            "markets": [
                (1, "a", "North"),
                (2, "b", "North"),
                (3, "c", "north"),
                (4, "d", None),
            ],
            "category_codes": [*CODES, ("paint", "red", 0), ("fuel", "Gas", 3)],
            "weight_profiles": list(weights.items()),
            "guide_points": [
                (9 - i, "g", vector) for i, vector in enumerate(guide_vectors)
            ],
            "embeddings": make_unique_rows(make_embedding),
        }
