"""Deduplicate queries into distinct probes, and join the search results back to the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, struct, xxhash64

from vicinage.operators.joins import salted_join
from vicinage.sources.folders import materialize

# The hash is redundant as part of the key, but lets shuffles sort on a numeric column.
PROBE_KEY = ["probe_hash", "probe"]


class DistinctProbes:
    """The distinct ``probe`` values of the queries, with their count and total and maximum k."""

    def __init__(self, queries: DataFrame):
        self._queries = queries.withColumn("probe_hash", xxhash64("probe"))
        self._counted = materialize(self._queries.groupBy(*PROBE_KEY, "bound").count())
        self.rows = self._counted.drop("count")
        stats = self.rows.agg(count("*"), F.sum("probe.k"), F.max("probe.k")).first()
        self.count, self.total_k, self.max_k = (value or 0 for value in stats)

    def hand_back(self, results: DataFrame, *, small: bool = False) -> DataFrame:
        """Join each probe's result row to its queries, using a broadcast join if ``small``."""
        if small:
            return self._queries.join(broadcast(results), PROBE_KEY)
        # Maps cannot be hashed; the other columns are enough to salt queries that share a probe.
        query_dtypes = self._queries.drop("probe", "bound").dtypes
        salt_key = struct(
            *(name for name, dtype in query_dtypes if "map<" not in dtype)
        )
        return salted_join(
            self._queries, results, PROBE_KEY, spread_by=salt_key, counts=self._counted
        )
