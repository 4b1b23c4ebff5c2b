"""Reproducible holdout splits in which no test row has a duplicate in the training set."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    broadcast,
    col,
    expr,
    inline,
    lit,
    shiftleft,
    struct,
    xxhash64,
)

from vicinage.functions.numbers import SEED, is_sampled
from vicinage.operators.joins import null_safe_join
from vicinage.sources.folders import materialize

# Each run uses one bit of a 64-bit mask.
MAX_RUNS = 63
MAX_BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class HoldoutConfig:
    """Settings to hold out about ``test_rows`` rows, capped at ``fraction`` of the dataset.

    With ``test_rows=None``, only ``fraction`` is used.
    """

    test_rows: int | None = 1000
    fraction: float = 0.2
    seed: int = SEED

    def __post_init__(self):
        if not 0 < self.fraction < 1 or (
            self.test_rows is not None and self.test_rows < 1
        ):
            raise ValueError(
                "a holdout needs at least one row and a fraction between 0 and 1"
            )

    def takes(self, id_column: str, run: int, size: int) -> Column:
        """Return a predicate selecting the run's held-out rows from a table of ``size`` rows."""
        probability = self.fraction
        if self.test_rows and size:
            probability = min(self.test_rows / size, probability)
        return is_sampled(id_column, run, probability, self.seed)


class HoldoutSplits:
    """Holdout splits for multiple runs, without copying the table for each run.

    ``flagged`` contains all rows, and bit i of ``held_out`` corresponds to ``runs[i]``. A held-out
    row is tested only if all its duplicates on the ``on`` columns are also held out, which
    prevents train/test leakage. Pass ``size`` to avoid recounting the rows.
    """

    def __init__(
        self,
        df: DataFrame,
        id_column: str,
        on: Sequence[str],
        config: HoldoutConfig = HoldoutConfig(),
        runs: range = range(1),
        size: int | None = None,
    ):
        if not 1 <= len(runs) <= MAX_RUNS:
            raise ValueError(f"between 1 and {MAX_RUNS} holdouts can be drawn at once")
        self.id_column = id_column
        self.on = list(on)
        self.runs = runs
        self.size = df.count() if size is None else size
        run_masks = (
            shiftleft(config.takes(id_column, run, self.size).cast("bigint"), bit)
            for bit, run in enumerate(runs)
        )
        flagged_df = df.withColumn("held_out", sum(run_masks))
        # A single hash per row is cheaper to recompute than to materialize; multiple hashes are not.
        self.flagged = materialize(flagged_df) if len(runs) > 1 else flagged_df
        self._held = materialize(self.flagged.filter("held_out != 0"))
        count_exprs = (
            f"count_if(getbit(held_out, {bit}) = 1)" for bit in range(len(runs))
        )
        self._n_held, *counts = self._held.selectExpr("count(*)", *count_exprs).first()
        self.n_train = {run: self.size - count for run, count in zip(runs, counts)}

    def training(self, runs: Sequence[int] | None = None) -> DataFrame:
        """Return the training rows for each ``run`` in ``runs``, or for all runs by default."""
        train_df = self._by_run(self.flagged, runs).filter(
            "getbit(held_out, run_bit) = 0"
        )
        return train_df.drop("held_out", "run_bit")

    def tests(self) -> DataFrame:
        """Return the test rows for each ``run``, with that run's ``run_bit``."""
        test_df = self._by_run(self._screened_for_twins()).filter(
            "getbit(tested, run_bit) = 1"
        )
        return materialize(test_df.drop("held_out", "tested"))

    def roles(self) -> DataFrame:
        """Return all rows with their first-run ``split_role``: train, test or dropped (duplicate)."""
        role = expr("if(getbit(tested, 0) = 1, 'test', 'dropped')")
        holdout_df = self._screened_for_twins().filter("getbit(held_out, 0) = 1")
        holdout_df = materialize(
            holdout_df.withColumn("split_role", role).drop("tested")
        )
        train_df = self.flagged.filter("getbit(held_out, 0) = 0")
        return (
            train_df.withColumn("split_role", lit("train"))
            .unionByName(holdout_df)
            .drop("held_out")
        )

    def _screened_for_twins(self) -> DataFrame:
        """Add the ``tested`` bitmask to held-out rows. Small holdouts avoid a full shuffle."""
        candidates_df = self.flagged
        if self._n_held <= MAX_BROADCAST_ROWS:
            hashes_df = broadcast(
                self._held.select(xxhash64(*self.on).alias("held_hash"))
            )
            candidates_df = candidates_df.join(
                hashes_df, xxhash64(*self.on) == col("held_hash"), "left_semi"
            )
        test_masks_df = candidates_df.groupBy(self.on).agg(
            bit_and("held_out").alias("tested")
        )
        return null_safe_join(self._held, test_masks_df, self.on)

    def _by_run(self, df: DataFrame, runs: Sequence[int] | None = None) -> DataFrame:
        selected = [
            (bit, run)
            for bit, run in enumerate(self.runs)
            if runs is None or run in runs
        ]
        pairs = array(*(struct(lit(bit), lit(run)) for bit, run in selected))
        return df.select(
            "*", inline(pairs.cast("array<struct<run_bit: int, run: int>>"))
        )


def holdout_split(
    df: DataFrame,
    id_column: str,
    on: Sequence[str],
    config: HoldoutConfig = HoldoutConfig(),
    run: int = 0,
) -> DataFrame:
    """Add ``split_role``: ``train``, ``test``, or ``dropped`` for a duplicate of a training row."""
    return HoldoutSplits(df, id_column, on, config, range(run, run + 1)).roles()
