"""Evaluation metrics for DataFrames with ``expected`` and ``predicted`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    try_divide,
    when,
)

from vicinage.functions.aggregates import mean_abs_error, mean_abs_pct_error

CLASSIFICATION_SCORES = (
    "macro_recall",
    "micro_precision",
    "f1",
    "compat_recall",
    "compat_precision",
    "compat_f1",
)


def error_aggregates(count_alias: str) -> list[Column]:
    """Return aggregate expressions for the row count, ``mae`` and ``mape``."""
    errors = mean_abs_error().alias("mae"), mean_abs_pct_error().alias("mape")
    return [count("*").alias(count_alias), *errors]


def class_counts(predictions_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count expected labels, predictions and true positives per group and ``class``."""
    correct_expr = "if(expected = predicted, count, 0L)"
    unpivot_expr = (
        f"stack(2, expected, count, 0L, {correct_expr}, predicted, 0L, count, 0L)"
    )
    count_columns = ("n_expected", "n_predicted", "n_correct")
    return (
        predictions_df.groupBy(*group_by, "expected", "predicted")
        .count()
        .select(*group_by, expr(unpivot_expr).alias("class", *count_columns))
        .dropna(subset="class")
        .groupBy(*group_by, "class")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )


def classification_report(
    predictions_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_pairs`` and CLASSIFICATION_SCORES per group; scores are null without predictions.

    ``macro_recall`` is the mean recall over expected classes, ``micro_precision`` the fraction of
    correct predictions, and ``f1`` their harmonic mean. The ``compat`` scores use the definitions
    from legacy reports: recall is the fraction of expected classes predicted at least as often as
    they occur, and precision is total true positives divided by predictions of classes below m,
    where m is the number of classes with a true positive. ``compat_precision`` can exceed 1.
    """
    n_expected, n_predicted, n_correct = map(
        col, ("n_expected", "n_predicted", "n_correct")
    )
    n_recalled_classes = count_if(n_correct > 0).over(Window.partitionBy(*group_by))
    compat_n_predicted = when(col("class") < col("classes_hit"), n_predicted)
    recall = avg(try_divide(n_correct, n_expected))
    precision = try_divide(F.sum(n_correct), F.sum(n_predicted))
    compat_recall = avg(
        when(n_expected > 0, (n_predicted >= n_expected).cast("double"))
    )
    compat_precision = try_divide(F.sum(n_correct), F.sum(compat_n_predicted))
    scores = (
        *(recall, precision, _harmonic_mean(recall, precision)),
        *(
            compat_recall,
            compat_precision,
            _harmonic_mean(compat_recall, compat_precision),
        ),
    )
    named_scores = zip(scores, CLASSIFICATION_SCORES)
    return (
        class_counts(predictions_df, group_by)
        .withColumn("classes_hit", n_recalled_classes)
        .groupBy(*group_by)
        .agg(
            coalesce(F.sum(n_expected), lit(0)).alias("n_pairs"),
            *(
                when(F.sum(n_predicted) > 0, score).alias(name)
                for score, name in named_scores
            ),
        )
    )


def _harmonic_mean(a: Column, b: Column) -> Column:
    return when(a * b == 0, 0.0).otherwise(2 * a * b / (a + b))
