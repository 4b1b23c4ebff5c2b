"""Compact parametric models that predict a positive label without storing training points."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, ln, percentile_approx

from vicinage.functions.numbers import sql_double
from vicinage.functions.vectors import elements
from vicinage.sources.small import collect_small, create_local_table
from vicinage.sources.stored import load, overwrite_table

MODEL_SCHEMA = """position int, term array<struct<feature: int, low: double, high: double>>,
    coefficient double"""
# Feature quantiles used as knots in the piecewise linear fit.
KNOTS = (0.0, 0.005, 0.02, 0.05, 0.15, 0.3, 0.5, 0.7, 0.85, 0.95, 0.995, 1.0)


class Factor(NamedTuple):
    """A raw feature, or one min-max scaled by ``low`` and ``high`` and clamped to [0, 1]."""

    feature: int
    low: float | None = None
    high: float | None = None

    def sql(self) -> str:
        value = f"features[{self.feature:d}]"
        if self.low is None:
            return value
        scaled = (
            f"({value} - {sql_double(self.low)}) / {sql_double(self.high - self.low)}"
        )
        return f"least(greatest({scaled}, 0D), 1D)"


# A product of factors. The empty term is the intercept.
Term = Sequence[Factor]


@dataclass(frozen=True)
class LogLinearModel:
    """Models ln(label) as a weighted sum of terms over ``features``. Persisted as numbers only.

    A model fitted on an empty dataset has no terms and predicts null.
    """

    terms: Sequence[Term] = ()
    coefficients: Sequence[float] = ()

    def predicted(self) -> Column:
        pairs = zip(self.terms, self.coefficients, strict=True)
        products = [
            f"{sql_double(coefficient)} * ({_sql(term)})" for term, coefficient in pairs
        ]
        return expr(f"exp({' + '.join(products) or 'NULL'})")

    def save(self, spark: SparkSession, path: str) -> None:
        rows = zip(range(len(self.terms)), self.terms, self.coefficients)
        overwrite_table(create_local_table(spark, rows, MODEL_SCHEMA).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogLinearModel:
        rows = sorted(collect_small(load(spark, path, MODEL_SCHEMA)))
        terms = [[Factor(*factor) for factor in row.term] for row in rows]
        return cls(terms, [row.coefficient for row in rows])


def fit_linear(
    points_df: DataFrame, label: str, n_features: int, penalty: float
) -> LogLinearModel:
    """Fit a ridge regression of ln(label) on the untransformed features."""
    return fit_terms(
        points_df, label, [[Factor(i)] for i in range(n_features)], penalty
    )


def fit_piecewise_linear(
    points_df: DataFrame, label: str, n_features: int, n_reweightings: int = 2
) -> LogLinearModel:
    """Fit a linear spline per feature plus pairwise interactions, targeting absolute error.

    Features are clamped to the training range, so predictions stay finite. Least squares is
    sensitive to mistyped labels, so each reweighting pass weights a point by its prediction divided
    by its relative error. This approximates least absolute error on the label's original scale.
    """
    quantile_aggs = (
        percentile_approx(x, list(KNOTS), 2000)
        for x in elements("features", n_features)
    )
    n_points, *knots = points_df.agg(count("*"), *quantile_aggs).first()
    if not n_points:
        return LogLinearModel()
    knots = {i: sorted(set(values)) for i, values in enumerate(knots)}
    spline_terms = [
        [Factor(i, *bounds)]
        for i, values in knots.items()
        for bounds in pairwise(values)
    ]
    full_range_factors = [
        Factor(i, values[0], values[-1])
        for i, values in knots.items()
        if len(values) > 1
    ]
    terms = [*spline_terms, *combinations(full_range_factors, 2)]
    penalty = 1 / n_points
    model = fit_terms(points_df, label, terms, penalty)
    for _ in range(n_reweightings):
        predicted = model.predicted()
        weight = predicted / greatest(F.abs(ln(predicted / col(label))), lit(0.1))
        model = fit_terms(points_df, label, terms, penalty, weight)
    return model


def fit_terms(
    points_df: DataFrame,
    label: str,
    terms: Sequence[Term],
    penalty: float,
    weight: Column | None = None,
) -> LogLinearModel:
    """Minimise the mean squared error of ln(label) plus ``penalty`` times the squared coefficients.

    The intercept is not penalised. The normal equations are accumulated per partition and summed
    in Spark, so the driver collects only one matrix, with a row and column per term.
    """
    terms = [[], *terms]
    n_columns = len(terms) + 1
    design_df = points_df.select(
        expr(f"array({', '.join(map(_sql, terms))}, ln(`{label}`))").alias("row"),
        (lit(1.0) if weight is None else weight).alias("weight"),
    )

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_columns, n_columns))
        for batch in batches:
            rows = batch["row"].flatten().to_numpy().reshape(-1, n_columns)
            gram += (rows.T * batch["weight"].to_numpy()) @ rows
        yield pa.record_batch({"entry": np.arange(gram.size), "value": gram.ravel()})

    entries = design_df.mapInArrow(compute_partial_gram, "entry bigint, value double")
    entries = entries.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros((n_columns, n_columns))
    gram.flat[entries["entry"].to_numpy()] = entries["value"].to_numpy()
    if not gram[0, 0]:
        return LogLinearModel()
    moments = gram / gram[0, 0]
    ridge = np.diag([0] + [penalty] * (len(terms) - 1))
    return LogLinearModel(
        terms, np.linalg.solve(moments[:-1, :-1] + ridge, moments[:-1, -1]).tolist()
    )


def _sql(term: Term) -> str:
    return " * ".join(factor.sql() for factor in term) or "1D"
