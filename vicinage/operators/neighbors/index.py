"""Exact nearest-neighbour join.

Distance is the square root of the weighted squared differences, summed in feature order. Ties are
broken by lowest id. Negative weights can make the sum negative; the distance is then NaN and sorts
last. One of four equivalent join strategies is chosen from the measured input sizes:

1. Few points: broadcast the points and stream the queries.
2. Few distinct queries, regardless of k: broadcast the queries, scan the points once and merge
   the partial neighbour lists.
3. Both large: group the queries by location and send each group its nearby points (its
   *vicinity*). Each neighbour list is built in a single task and never shuffled.
4. Fallback for queries whose neighbours are too scattered for that: partition the points into
   cells of feature space. Each query searches its nearest cell, then others only if they could
   contain a nearer point.

Identical queries are deduplicated into one *probe*, and duplicate points are distributed across
cells by id, so neither side is skewed when one vector makes up much of a table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property, reduce

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    raise_error,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from vicinage.operators.neighbors.batches import Points
from vicinage.operators.neighbors.block import GRID_MAX_FEATURES, Block
from vicinage.operators.neighbors.broadcasts import (
    search_broadcast_points,
    ask_with_broadcast_probes,
)
from vicinage.operators.neighbors.cells import Cells, point_bytes
from vicinage.operators.neighbors.distinct import PROBE_KEY, DistinctProbes
from vicinage.operators.neighbors.limits import Limits
from vicinage.operators.neighbors.questions import (
    LISTS,
    MEANS,
    NEIGHBOR_BYTES,
    SearchOperation,
    merge_lists,
    merge_totals,
    nearest_operation,
    within_operation,
)
from vicinage.operators.neighbors.rules import Rule
from vicinage.operators.neighbors.vicinities import Vicinities, max_patches_per_query
from vicinage.session import broadcast
from vicinage.sources.folders import materialize

# Factor by which the number of cells a probe may search grows with each pass.
REACH_GROWTH = 16
# Scaling cell size with k reduces merging, but only pays off if each point is in many neighbour
# lists. With fewer probes, small cells are better because more of them can be pruned.
USUAL_K = 100
CROWDED_LISTS_PER_POINT = 32
# If a task can hold fewer patches per query than this, almost no query would fit in a vicinity.
MIN_PATCHES_PER_QUERY = 8
# A guaranteed bound covers k sampled points, and fits if k is at most this many per allowed patch.
SURE_K_PER_PATCH = 3


class NeighborIndex:
    """A reusable nearest-neighbour index over a table of points.

    ``id_column`` holds unique integers. ``features`` holds arrays of finite numbers, of the same
    length in points and queries. ``label`` is a numeric column returned with each neighbour. Both
    tables may be read more than once, so checkpoint any non-deterministic input.

    Pass ``size`` to skip counting the points. ``serving`` optimises a large table for many small
    searches: it is written once, clustered by cell, and each search reads only the cells it needs.
    """

    def __init__(
        self,
        points: DataFrame,
        id_column: str,
        label: str | None = None,
        *,
        features: str = "features",
        rules: Sequence[Rule] = (),
        size: int | None = None,
        serving: bool = False,
    ):
        self.features = features
        self.rules = tuple(rules)
        self.serving = serving
        self.limits = Limits.of(points.sparkSession)
        tags = [rule.tag for rule in rules]
        self.points = points.filter(_all_not_null(tags)).select(
            col(id_column).cast("bigint").alias("id"),
            (col(label) if label else lit(0)).cast("double").alias("label"),
            col(features).cast("array<double>").alias("features"),
            array(*tags).cast("array<bigint>").alias("tags"),
        )
        if size is None:
            size, width = self.points.agg(count("*"), F.max(F.size("features"))).first()
        else:
            width = size and self.points.select(F.size("features")).first()[0]
        self.size: int = size
        self.width: int = width or 0
        self._cells: Cells | None = None

    def nearest(
        self,
        queries: DataFrame,
        k: int | Column,
        *,
        weights: Sequence[float] | Column | None = None,
        lists: Sequence[str] = tuple(LISTS),
        summary: Mapping[str, Column] | None = None,
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return each query with lists of up to k nearest points, ordered by distance.

        ``k`` and ``weights`` may vary per query. A feature with weight 0 is ignored and may be
        missing. ``lists`` selects from ``distances``, ``neighbor_ids`` and ``labels``. It may also
        include ``plain_mean`` and ``rank_mean``, which are much cheaper than a long list.
        ``summary`` replaces the lists with columns derived from them before the shuffle.
        ``keep`` selects the query columns to return (default: all); the rest are pruned up front.
        """
        if isinstance(k, int) and k < 1:
            raise ValueError("k must be at least 1")
        outputs = dict(summary or {name: col(name) for name in lists})
        result_cols = [column.alias(name) for name, column in outputs.items()]
        keep_cols = keep or queries.columns
        prepared = self._with_probes(queries, k, weights, math.nan).select(
            *keep_cols, "probe", "bound"
        )
        if self._is_small:
            query_results = self._ask_in_place(prepared, nearest_operation(lists))
            return query_results.select(*keep_cols, *result_cols)

        parts = []
        if vicinity_input := self._as_crowd(prepared):
            packed, max_k = vicinity_input
            sure = not summary and max_k <= SURE_K_PER_PATCH * self._vicinities.most
            operation = nearest_operation(lists)
            query_results, prepared = self._nearest_in_vicinities(
                packed, operation, result_cols, sure=sure
            )
            if prepared.isEmpty():
                return query_results
            parts.append(query_results)
        list_cols = ("labels" if name in MEANS else name for name in lists)
        operation = nearest_operation(["distances", "neighbor_ids", *list_cols])
        probes = DistinctProbes(prepared)
        result_bytes = (
            probes.count * self._point_bytes + probes.total_k * NEIGHBOR_BYTES
        )
        can_broadcast = result_bytes <= self.limits.broadcast_bytes
        if self.serving or not self._are_few(probes.count):
            probe_results = self._nearest_by_cells(probes, operation, result_cols)
        elif result_bytes * self._scan_tasks <= self.limits.broadcast_bytes:
            probe_results = self._scan(probes.rows, operation, probes.max_k).select(
                *PROBE_KEY, *result_cols
            )
        else:
            probe_results = self._scan_within_guesses(probes, operation, result_cols)
        query_results = probes.hand_back(probe_results, small=can_broadcast)
        return reduce(
            DataFrame.union, parts, query_results.select(*keep_cols, *outputs)
        )

    def within(self, queries: DataFrame, radius: float) -> DataFrame:
        """Return each query with aggregates over all points within ``radius`` (inclusive).

        Adds ``n_close``, plus ``label_sum``, ``lowest_label``, ``highest_label`` and ``lowest_id``,
        which are null if no point is in range. Query-point pairs are never materialized.
        """
        prepared = self._with_probes(queries, 1, None, radius)
        operation = within_operation()
        if self._is_small:
            query_results = self._ask_in_place(prepared, operation)
        else:
            probes = DistinctProbes(prepared)
            cells = self._cells_for(USUAL_K)
            routed = cells.route(probes.rows, cells.count)
            parts = cells.ask(
                routed.select(*PROBE_KEY, "bound", "cells"), operation, PROBE_KEY
            )
            query_results = probes.hand_back(merge_totals(parts, PROBE_KEY))
        return query_results.select(*queries.columns, *operation.columns).fillna(
            {"n_close": 0}
        )

    @property
    def _point_bytes(self) -> int:
        return point_bytes(self.width, self.rules)

    @property
    def _is_small(self) -> bool:
        return self.size * self._point_bytes <= self.limits.broadcast_bytes

    @cached_property
    def _block(self) -> Broadcast:
        block = Block(Points.from_arrow(self.points.toArrow()), self.rules)
        return broadcast(self.points.sparkSession, block)

    def _are_few(self, n_probes: int) -> bool:
        can_broadcast = n_probes * self._point_bytes <= self.limits.broadcast_bytes
        return can_broadcast and n_probes <= self.limits.scan_probes

    @property
    def _sampled_share(self) -> float:
        return self.limits.broadcast_bytes / 2 / (self.size * self._point_bytes)

    @cached_property
    def _sample(self) -> Broadcast | None:
        """A broadcast block of sampled points for estimating distances, or None if it is empty."""
        sample = self.points.sample(self._sampled_share, 0).toArrow()
        if not len(sample):
            return None
        return broadcast(
            self.points.sparkSession, Block(Points.from_arrow(sample), self.rules)
        )

    @property
    def _scan_tasks(self) -> int:
        """The fewest tasks that keep all cores busy, since each adds a partial list per probe."""
        bytes_per_core = self.size * self._point_bytes / self.limits.cores
        return self.limits.cores * math.ceil(bytes_per_core / self.limits.task_bytes)

    @cached_property
    def _spread(self) -> DataFrame:
        """The points to scan, repartitioned and materialized once if necessary."""
        if self.size * self._point_bytes >= self.limits.task_bytes * self.limits.tasks:
            return self.points
        # A table this small may have fewer files or row groups than there are cores.
        return materialize(self.points.repartition(self._scan_tasks, "id"))

    @cached_property
    def _vicinities(self) -> Vicinities:
        shape = (self.size, self.width)
        sample_args = (self._sample, self._sampled_share)
        return Vicinities(self.points, *shape, self.rules, self.limits, *sample_args)

    def _cells_for(self, k: float) -> Cells:
        """Return the cells, built on first use and sized by k so few lists span multiple cells."""
        if self._cells is None:
            scaled_size = self.limits.cell_points * k / USUAL_K
            scaled_size = int(
                min(scaled_size, self.limits.task_bytes / self._point_bytes / 2)
            )
            limits = self.limits._replace(
                cell_points=max(self.limits.cell_points, scaled_size)
            )
            shape = self.size, self.width
            self._cells = Cells(
                self.points, *shape, self.rules, limits, clustered=self.serving
            )
        return self._cells

    def _with_probes(
        self,
        queries: DataFrame,
        k: int | Column,
        weights: Sequence[float] | Column | None,
        radius: float,
    ) -> DataFrame:
        features = self._of_right_width(col(self.features).cast("array<double>"))
        if weights is None:
            weights = array().cast("array<double>")
        else:
            weights = weights if isinstance(weights, Column) else lit(list(weights))
            weights = self._of_right_width(weights.cast("array<double>"))
            features = zip_with(
                features, weights, lambda x, w: when(w == 0, 0.0).otherwise(x)
            )
        term_cols = [name for rule in self.rules for name in rule.query_columns]
        filled_terms = array(*(coalesce(name, lit(0)) for name in term_cols))
        effective_k = coalesce(when(_all_not_null(term_cols), k), lit(0))
        probe = struct(
            features.alias("features"),
            weights.alias("weights"),
            filled_terms.cast("array<bigint>").alias("terms"),
            effective_k.cast("int").alias("k"),
        )
        return queries.withColumns(
            {"probe": probe, "bound": _key(lit(radius), lit(math.inf))}
        )

    def _of_right_width(self, vector: Column) -> Column:
        width_error = raise_error(f"features and weights must have {self.width} values")
        return when(F.size(vector) == self.width, vector).otherwise(width_error)

    def _ask_in_place(
        self, queries: DataFrame, operation: SearchOperation
    ) -> DataFrame:
        if self.size == 0:
            return queries.drop("probe").withColumns(operation.no_answer())
        # Searching costs far more than reading, so even a small input should keep all cores busy.
        if len(queries.inputFiles()) < 2 * self.limits.tasks:
            queries = queries.repartition(self.limits.tasks)
        return search_broadcast_points(queries, self._block, operation)

    def _as_crowd(self, queries: DataFrame) -> tuple[DataFrame, int] | None:
        """Prepare the input for a vicinity search, or return None if that strategy is unsuitable.

        Returns ``query, probe, bound`` rows distributed across the cores, and their maximum k.
        """
        fraction = self._sampled_share
        max_patches = fraction and max_patches_per_query(
            self._point_bytes, fraction, self.limits
        )
        if (
            self.serving
            or self.width > GRID_MAX_FEATURES
            or max_patches < MIN_PATCHES_PER_QUERY
        ):
            return None
        with_partition_id = queries.withColumn("part", spark_partition_id())
        counts = map(approx_count_distinct, (xxhash64("probe"), "part"))
        n_probes, n_partitions, max_k = with_partition_id.agg(
            *counts, F.max("probe.k")
        ).first()
        if self._are_few(n_probes) or self._sample is None:
            return None
        query = struct(*queries.drop("probe", "bound").columns)
        packed = queries.select(query.alias("query"), "probe", "bound")
        if 2 * n_partitions < self.limits.cores:
            packed = packed.repartition(self.limits.tasks)
        return packed, max_k

    def _nearest_in_vicinities(
        self,
        queries: DataFrame,
        operation: SearchOperation,
        result_cols: Sequence[Column],
        *,
        sure: bool,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the queries with provably exact results, and those that need a fallback search.

        Results are materialized to split the two. For full neighbour lists that would dominate I/O,
        so ``sure`` searches within wider, guaranteed bounds and skips materializing the results.
        """
        results, unresolved = self._vicinities.ask(queries, operation, sure)
        results = results.withColumn("results", struct(*result_cols))
        unresolved = unresolved["query", "probe"]
        if not sure:
            unproven_probe = when(~col("proven"), col("probe")).alias("probe")
            results = materialize(results.select("query", unproven_probe, "results"))
            unresolved = unresolved.union(
                results.filter(isnotnull("probe"))["query", "probe"]
            )
            results = results.filter(isnull("probe"))
        return (
            results.select("query.*", "results.*"),
            materialize(
                unresolved.select("query.*", "probe", _unbounded_key().alias("bound"))
            ),
        )

    def _scan(
        self, probes: DataFrame, operation: SearchOperation, max_k: int
    ) -> DataFrame:
        block_size = max(self.limits.task_bytes // self._point_bytes, 1)
        points = self._spread
        parts = ask_with_broadcast_probes(
            probes, points, self.rules, operation, block_size
        )
        parts = parts.filter(F.size("neighbor_ids") > 0)
        parts = parts.unionByName(probes.withColumns(operation.no_answer()))
        max_blocks = (
            self.size // min(block_size, self.limits.cell_points) + self.limits.tasks
        )
        merged = merge_lists(
            parts, PROBE_KEY, col("probe.k"), max_k=max_k, max_parts=max_blocks
        )
        return _with_label_means(merged)

    def _scan_within_guesses(
        self,
        probes: DistinctProbes,
        operation: SearchOperation,
        result_cols: Sequence[Column],
    ) -> DataFrame:
        """Scan with a sample-based estimate of each k-th distance to keep partial lists short.

        The bound is set five standard deviations above the expected sample rank of the k-th point.
        The rare probe that finds too few points within it is retried without a bound.
        """
        fraction = self._sampled_share
        bounded = probes.rows
        k = col("probe.k")
        if (block := self._sample) is not None:
            rank = least(k, ceil(fraction * k + 5 * sqrt(fraction * k) + 4).cast("int"))
            sample_probe = col("probe").withField("k", rank)
            sample_queries = bounded.withColumns(
                {"wanted": col("probe"), "probe": sample_probe}
            )
            results = search_broadcast_points(
                sample_queries.repartition(self.limits.tasks),
                block,
                nearest_operation(["distances"]),
            )
            estimate = coalesce(get("distances", k - 1), "bound.distance")
            bounded = results.select(
                "probe_hash", "wanted", _key(estimate, lit(math.inf))
            )

        results = self._scan(bounded.toDF(*PROBE_KEY, "bound"), operation, probes.max_k)
        is_full = (F.size("neighbor_ids") >= k).alias("is_full")
        results = materialize(results.select(*PROBE_KEY, is_full, *result_cols))
        incomplete = results.filter(~col("is_full")).select(
            *PROBE_KEY, _unbounded_key().alias("bound")
        )
        if incomplete.isEmpty():
            return results.drop("is_full")
        retried = self._scan(incomplete, operation, probes.max_k).select(
            *PROBE_KEY, *result_cols
        )
        return results.filter("is_full").drop("is_full").unionByName(retried)

    def _nearest_by_cells(
        self,
        probes: DistinctProbes,
        operation: SearchOperation,
        result_cols: Sequence[Column],
    ) -> DataFrame:
        """Search more cells on each pass for unresolved probes, merging in earlier results."""
        mean_k = probes.total_k / max(probes.count, 1)
        high_overlap = probes.total_k > CROWDED_LISTS_PER_POINT * self.size
        cells = self._cells_for(mean_k if high_overlap else USUAL_K)
        k = col("probe.k")
        is_full = F.size("neighbor_ids") == k
        is_exact = is_full & (_key_at(k) < col("horizon"))
        is_resolved = (k == 0) | (col("horizon.id") == math.inf) | is_exact
        bound = when(is_full, _key_at(k)).otherwise(_unbounded_key()).alias("bound")
        progress = when(
            ~is_resolved, struct(bound, "visited", *operation.columns)
        ).alias("progress")
        resolved_dfs = []
        pending = probes.rows
        state_cols = [*PROBE_KEY, "horizon", "visited"]
        for max_cells in _cell_limits_per_pass(mean_k / self.size, cells.count):
            routed = cells.route(pending, max_cells).withColumn(
                "visited", concat("visited", "cells")
            )
            if not resolved_dfs and max_cells * cells.shards.max() == 1:
                results = cells.ask(routed, operation, state_cols)
            else:
                # Shuffle partial lists by surrogate key: a probe can be far larger than its list.
                routed = routed.withColumn("k", k)
                merge_key = ["ticket", "k"]
                previous = (
                    routed
                    if resolved_dfs
                    else routed.withColumns(operation.no_answer())
                )
                visits = routed.select(*PROBE_KEY, *merge_key, "bound", "cells")
                parts = cells.ask(visits, operation, merge_key).filter(
                    F.size("neighbor_ids") > 0
                )
                parts = parts.unionByName(
                    previous.drop("cells"), allowMissingColumns=True
                )
                merge_limits = {
                    "max_k": probes.max_k,
                    "max_parts": 1 + max_cells * int(cells.shards.max()),
                }
                results = merge_lists(
                    parts, merge_key, col("k"), carried=state_cols, **merge_limits
                )
            results = materialize(
                _with_label_means(results).select(*PROBE_KEY, progress, *result_cols)
            )
            resolved_dfs.append(results.filter(isnull("progress")).drop("progress"))
            pending = results.filter(isnotnull("progress")).select(
                *PROBE_KEY, "progress.*"
            )
            if max_cells == cells.count or pending.isEmpty():
                break
        return reduce(DataFrame.unionByName, resolved_dfs)


def _cell_limits_per_pass(k_fraction: float, n_cells: int) -> Iterator[int]:
    """Yield the maximum cells per probe for each pass, given k as a fraction of all points."""
    max_cells = max(math.ceil(2 * k_fraction * n_cells), 1)
    while max_cells < n_cells:
        yield max_cells
        max_cells = (
            REACH_GROWTH * max_cells
            if 2 * REACH_GROWTH * max_cells < n_cells
            else n_cells
        )
    yield n_cells


def _with_label_means(results: DataFrame) -> DataFrame:
    """Add the label means of fully merged neighbour lists. Spark prunes any that are unused."""
    if "labels" not in results.columns:
        return results
    return results.withColumns({name: mean("labels") for name, mean in MEANS.items()})


def _all_not_null(names: Sequence[str]) -> Column:
    return reduce(lambda acc, name: acc & isnotnull(name), names, lit(True))


def _key(distance: Column, point_id: Column) -> Column:
    return struct(
        distance.cast("double").alias("distance"), point_id.cast("double").alias("id")
    )


def _unbounded_key() -> Column:
    return _key(lit(math.nan), lit(math.inf))


def _key_at(rank: Column) -> Column:
    position = (rank - 1).cast("int")
    return _key(get("distances", position), get("neighbor_ids", position))
