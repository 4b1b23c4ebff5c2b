"""Feature selection and weight tuning. Each iteration scores all candidates in one Spark job."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from vicinage.operators.experiments import Experiment

Weights = tuple[float, ...]


def select_features(experiment: Experiment, k: int) -> list[tuple[int, float, float]]:
    """Run greedy forward selection until the MAE, rounded to four decimals, stops improving.

    Returns ``(feature index, MAE, MAPE)`` for each feature, in selection order.
    """
    features = range(experiment.index.width)
    selected = []
    remaining = list(features)
    best_mae = math.inf
    while remaining:
        candidates = [
            [float(f == candidate or f not in remaining) for f in features]
            for candidate in remaining
        ]
        errors = dict(zip(remaining, experiment.errors_of_weights(candidates, k)))
        if errors[remaining[0]][0] is None:
            break
        step_mae, best_feature = min(
            (round(mae, 4), feature) for feature, (mae, _) in errors.items()
        )
        if step_mae >= best_mae:
            break
        selected.append((best_feature, *errors[best_feature]))
        remaining.remove(best_feature)
        best_mae = step_mae
    return selected


def learn_weights(
    experiment: Experiment, n_features: int, k: int, min_gain: float = 0.005
) -> tuple[list[float], float | None, float | None]:
    """Tune feature weights by local search, doubling or halving individual weights.

    Each iteration applies all improving moves at once, and falls back to the best single move if
    that scores better. The search stops when no move lowers the MAE by more than the fraction
    ``min_gain``.

    Returns the weights normalised to sum to 1, their MAE, and the baseline MAE with all weights 1.
    """
    mae_cache: dict[Weights, float | None] = {}
    baseline = (1.0,) * n_features
    current = best_candidate = _normalise_weights(baseline)
    while True:
        candidates = {
            move: _scale_weights(current, dict([move]))
            for move in product(range(n_features), (0.5, 2))
        }
        unscored = sorted({baseline, current, *candidates.values()} - mae_cache.keys())
        mae_cache.update(
            zip(unscored, (mae for mae, _ in experiment.errors_of_weights(unscored, k)))
        )
        if mae_cache[baseline] is None:
            break
        if mae_cache[current] > mae_cache[best_candidate]:
            current = best_candidate
            continue
        moves_by_mae_desc = sorted(
            candidates, key=lambda move: mae_cache[candidates[move]], reverse=True
        )
        best_candidate = candidates[moves_by_mae_desc[-1]]
        # Normalisation can change tie-breaking, so uniform weights may start out slightly worse
        # than the baseline. Accept any improvement until the baseline MAE is reached.
        required_gain = min_gain if mae_cache[current] <= mae_cache[baseline] else 0
        if mae_cache[best_candidate] >= (1 - required_gain) * mae_cache[current]:
            break
        improving_moves = dict(
            move
            for move in moves_by_mae_desc
            if mae_cache[candidates[move]] < mae_cache[current]
        )
        current = _scale_weights(current, improving_moves)
    return list(current), mae_cache[current], mae_cache[baseline]


def _scale_weights(weights: Sequence[float], factors: dict[int, float]) -> Weights:
    return _normalise_weights(
        [weight * factors.get(i, 1) for i, weight in enumerate(weights)]
    )


def _normalise_weights(weights: Sequence[float]) -> Weights:
    return tuple(weight / math.fsum(weights) for weight in weights)
