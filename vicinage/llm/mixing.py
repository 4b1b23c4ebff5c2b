"""Temperature mixing: allocate a token budget across sources and sample documents to fill it.

A source's weight is its share of the tokens raised to an exponent, normalised. An exponent of 1
preserves the corpus distribution and 0 makes it uniform. Lowering it increases both the entropy of
the weights and the epochs over the smallest source, so either target can be solved by bisection.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from vicinage.llm.columns import working_columns
from vicinage.llm.storage import materialize

BISECTION_STEPS = 60


def word_count(text: Column | str) -> Column:
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))


def solve_exponent(
    sizes: np.ndarray,
    n_sources: np.ndarray,
    budget: float,
    target_entropy: float = 1.0,
    max_epochs: float = np.inf,
) -> float:
    """Return the highest exponent in [0, 1] that meets the entropy target, subject to an epoch cap.

    There are ``n_sources[i]`` sources of ``sizes[i]`` tokens. ``target_entropy`` is a fraction of
    the entropy of uniform weights. If any source would exceed ``max_epochs``, return the lowest
    exponent that satisfies that limit instead.
    """

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (n_sources @ sizes**exponent)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = -n_sources @ (
            compute_weights(exponent) * np.log(compute_weights(exponent))
        )
        return entropy < target_entropy * np.log(n_sources.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        return (compute_weights(exponent) * budget / sizes).max() <= max_epochs

    if not len(sizes):
        return 1.0
    if budget > max_epochs * (n_sources @ sizes):
        raise ValueError(
            f"{max_epochs} passes over the corpus cannot fill {budget} tokens"
        )
    return max(_bisect(is_below_target_entropy)[0], _bisect(is_within_max_epochs)[1])


def plan_mixture(
    docs: DataFrame,
    budget: int | None = None,
    *,
    target_entropy: float = 1.0,
    max_epochs: float = 4.0,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``weight``, token ``quota`` and last-epoch cutoff for each source with tokens.

    ``budget`` defaults to the corpus token count, and ``tokens`` to the word count of the text. See
    ``solve_exponent`` for the weights and ``mix_sources`` for how documents are sampled.
    """
    if budget is not None and budget < 0 or not 0 <= target_entropy <= 1:
        raise ValueError(
            "the budget cannot be negative, and the entropy is a share from 0 to 1"
        )
    token_counts_df = materialize(
        _with_token_counts(docs, tokens, seed).select("source", "_key", "n_tokens"),
        "sizes",
    )
    agg_exprs = (F.sum("n_tokens").alias("available"), count("*").alias("n_docs"))
    sources_df = materialize(
        token_counts_df.groupBy("source").agg(*agg_exprs), "sources"
    )

    # Safe to collect: sizes summing to T have fewer than sqrt(2T) distinct values, regardless of
    # the number of sources.
    histogram = sources_df.groupBy("available").count().toArrow().sort_by("available")
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    budget = float(counts @ sizes) if budget is None else budget
    exponent = solve_exponent(sizes, counts, budget, target_entropy, max_epochs)
    weight = F.pow("available", exponent) / float(counts @ sizes**exponent)
    plan_df = sources_df.withColumns(
        {"exponent": lit(exponent), "weight": weight}
    ).withColumns(
        {
            "quota": floor(col("weight") * (budget * (1 + 1e-14))),
            "n_blocks": F.pow(2, ceil(log2("n_docs") / 2)).cast("bigint"),
        }
    )
    plan_df = plan_df.withColumn("whole_epochs", expr("quota div available"))
    return _with_cutoffs(plan_df, token_counts_df, seed)


@working_columns("_key", "_plan")
def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    *,
    target_entropy: float = 1.0,
    max_epochs: float = 4.0,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sampled document and epoch.

    Adds ``n_tokens``, ``weight``, ``epoch`` and ``position``. Each source is hashed into blocks,
    which are read in a different permutation each epoch until the next document would exceed the
    source's quota. ``position`` is the block's relative offset in that sequence, from 0 to 1;
    sorting by it interleaves the sources in proportion to their weights.

    A null source is treated as its own source. Documents without tokens, such as null texts, are
    never sampled. Duplicate rows all count towards the quota and are included or excluded together.
    Long texts are not truncated, empty input gives empty output, and added columns overwrite
    existing columns of the same name.
    """
    plan_df = plan_mixture(
        docs,
        budget,
        target_entropy=target_entropy,
        max_epochs=max_epochs,
        tokens=tokens,
        seed=seed,
    )
    plan_col = col("_plan")
    df = _join_plan(_with_token_counts(docs, tokens, seed), plan_df)
    last_epoch_position = _block_position(plan_col.whole_epochs, seed)
    in_last_epoch = (last_epoch_position < plan_col.stop_place) | (
        (last_epoch_position == plan_col.stop_place) & (col("_key") < plan_col.stop_key)
    )
    n_epochs = plan_col.whole_epochs + in_last_epoch.cast("int")
    df = df.withColumn(
        "epoch", explode(when(n_epochs > 0, sequence(lit(0), n_epochs - 1)))
    )
    step = col("epoch") * plan_col.n_blocks + _block_position(col("epoch"), seed)
    position = (step + 0.5) / (
        plan_col.whole_epochs * plan_col.n_blocks + plan_col.stop_place + 1
    )
    return df.withColumns({"weight": plan_col.weight, "position": position}).drop(
        "_key", "_plan"
    )


def _bisect(predicate: Callable[[float], bool]) -> tuple[float, float]:
    """Return tight bounds on the point in [0, 1] where ``predicate`` changes from false to true."""
    if predicate(0.0) or not predicate(1.0):
        return (0.0, 0.0) if predicate(0.0) else (1.0, 1.0)
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return low, high


def _with_token_counts(docs: DataFrame, tokens: Column | None, seed: int) -> DataFrame:
    """Filter to rows with tokens, and add ``n_tokens`` and a pseudorandom ``_key``."""
    has_tokens = (
        col("text").rlike(r"[^\x20\x09-\x0D]") if tokens is None else tokens > 0
    )
    n_tokens = (word_count("text") if tokens is None else tokens).cast("bigint")
    key = xxhash64(lit(seed), "doc_id", "text")
    return docs.filter(has_tokens).withColumns({"n_tokens": n_tokens, "_key": key})


def _join_plan(df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Join each row to its source's plan, added as a ``_plan`` struct.

    Spark broadcasts the plan if there are few sources, and otherwise splits skewed partitions.
    """
    plan_df = plan_df.select(struct("*").alias("_plan"))
    return df.drop("_plan").join(plan_df, col("source").eqNullSafe(col("_plan.source")))


def _block_position(epoch: Column, seed: int) -> Column:
    """Return the position of a row's block within an epoch.

    The block count is a power of two, so any odd factor gives a permutation.
    """
    n_blocks = col("_plan.n_blocks")
    factor, shift = (
        pmod(xxhash64(lit(seed), "source", epoch.cast("bigint"), lit(salt)), n_blocks)
        for salt in ("factor", "shift")
    )
    return pmod(factor.bitwiseOR(1) * pmod("_key", n_blocks) + shift, n_blocks)


def _with_cutoffs(
    plan_df: DataFrame, token_counts_df: DataFrame, seed: int
) -> DataFrame:
    """Find the first block, and the first document in it, to exceed the quota in the last epoch.

    A source of n documents has about sqrt(n) blocks of sqrt(n) documents each, which bounds the
    window partition size of both cumulative sums.
    """
    plan_df = plan_df.withColumn("unspent", col("quota") % col("available"))
    position = _block_position(col("_plan.whole_epochs"), seed)
    plan_df = _first_over_budget(
        _join_plan(token_counts_df, plan_df), position, "stop_place"
    )
    last_block_df = _join_plan(token_counts_df, plan_df).filter(
        position == col("_plan.stop_place")
    )
    return _first_over_budget(last_block_df, col("_key"), "stop_key")


def _first_over_budget(df: DataFrame, sort_key: Column, output_col: str) -> DataFrame:
    totals_df = df.groupBy("_plan", sort_key.alias(output_col)).agg(
        F.sum("n_tokens").alias("cost")
    )
    preceding_tokens = F.sum("cost").over(
        Window.partitionBy("_plan.source").orderBy(output_col)
    ) - col("cost")
    totals_df = totals_df.withColumn("spent", preceding_tokens).select(
        "_plan.*", output_col, "cost", "spent"
    )
    totals_df = totals_df.withColumn("unspent", col("unspent") - col("spent"))
    return materialize(
        totals_df.filter("unspent >= 0 AND unspent < cost").drop("cost", "spent"),
        "plan",
    )
