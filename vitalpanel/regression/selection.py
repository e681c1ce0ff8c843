"""Hyperparameter tuning and out-of-sample model evaluation.

Each function scans the data once to aggregate moments per split, fold or period. All models and
error metrics are then derived from those moments.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame

from vitalpanel.regression.elastic_net import DEFAULT_NET, ElasticNet
from vitalpanel.regression.features import NORMALISED_FEATURES
from vitalpanel.regression.linear import (
    WEIGHT_SCHEMA,
    LinearModel,
    NoTrainingRows,
    summarise_split,
)
from vitalpanel.regression.moments import Moments, collect_moments
from vitalpanel.regression.split import Split
from vitalpanel.sources.tables import create_small_table

PATH_PENALTIES = (10.0, 3.0, 1.0, 0.3, 0.1, 0.03, 0.01)
GRID_PENALTIES = (0.01, 0.1, 0.3, 1.0)
GRID_L1_RATIOS = (0.2, 0.5, 0.8)
BACKTEST_CUTOFFS = range(1950, 2021, 10)


@dataclass(frozen=True)
class CrossValidation:
    """Grid search ``scores``, the ``best`` hyperparameters and the ``model`` refit on all folds."""

    scores: DataFrame
    best: ElasticNet
    model: LinearModel


def penalty_path(
    split: Split,
    features: Sequence[str] = NORMALISED_FEATURES,
    penalties: Sequence[float] = PATH_PENALTIES,
    l1_ratio: float = DEFAULT_NET.l1_share,
) -> DataFrame:
    """Return the weights, nonzero coefficient count and train/test RMSE for each penalty."""
    holdout = summarise_split(split, features)
    path = []
    for penalty in penalties:
        model = holdout.fit(ElasticNet(penalty, l1_ratio))
        nonzero_count = np.count_nonzero(model.weights[:-1])
        path.append((penalty, *model.weights, nonzero_count, *holdout.errors(model)))
    schema = f"penalty double, {WEIGHT_SCHEMA}, nonzero_count int, train_rmse double, test_rmse double"
    return create_small_table(split.rows.sparkSession, path, schema)


def cross_validate(
    split: Split,
    features: Sequence[str] = NORMALISED_FEATURES,
    penalties: Sequence[float] = GRID_PENALTIES,
    l1_ratios: Sequence[float] = GRID_L1_RATIOS,
    fold_count: int = 5,
) -> CrossValidation:
    """Cross-validate each (penalty, L1 ratio) pair on the training set of a key-based split.

    Rows are assigned to folds by bucket. Ties go to the highest penalty, then the highest L1 ratio.
    If only one fold has rows, nothing can be held out: the RMSEs are null and all candidates tie.
    """
    folds = collect_moments(split.train, features, f"bucket % {fold_count}")
    if not folds:
        raise NoTrainingRows
    cv_splits = [
        (
            Moments.pool(folds[other] for other in sorted(folds) if other != fold),
            folds[fold],
        )
        for fold in sorted(folds)
        if len(folds) > 1
    ]
    metrics = {}
    for net in (ElasticNet(*params) for params in product(penalties, l1_ratios)):
        rmses = [
            float(validation.rmse(net.solve(train))) for train, validation in cv_splits
        ]
        metrics[net] = (
            (fmean(rmses), min(rmses), max(rmses)) if rmses else (None, None, None)
        )
    best = min(
        metrics, key=lambda net: (metrics[net][0] or 0.0, -net.penalty, -net.l1_share)
    )
    scores = [
        (net.penalty, net.l1_share, *metrics[net], net == best) for net in metrics
    ]
    schema = (
        "penalty double, l1_share double, "
        "mean_rmse double, min_rmse double, max_rmse double, is_best boolean"
    )
    model = LinearModel(features, best.solve(Moments.pool(folds.values())))
    return CrossValidation(
        create_small_table(split.rows.sparkSession, scores, schema), best, model
    )


def backtest(
    df: DataFrame,
    features: Sequence[str] = NORMALISED_FEATURES,
    net: ElasticNet = DEFAULT_NET,
    cutoffs: range = BACKTEST_CUTOFFS,
) -> DataFrame:
    """Train on the years before each cutoff and test on the years up to the next cutoff.

    Unlike a random split, which trains on every year, this measures performance on future data.
    Cutoffs with an empty training or test set are skipped.
    """
    ends = [*cutoffs, cutoffs[-1] + cutoffs.step]
    period_end = (
        f"CASE {' '.join(f'WHEN year_value < {end} THEN {end}' for end in ends)} END"
    )
    periods = collect_moments(
        df.filter(f"year_value < {ends[-1]}"), features, period_end
    )
    results = []
    for cutoff in cutoffs:
        train_periods = [periods[end] for end in sorted(periods) if end <= cutoff]
        test = periods.get(cutoff + cutoffs.step)
        if train_periods and test:
            train = Moments.pool(train_periods)
            weights = net.solve(train)
            rmses = (train.rmse(weights), test.rmse(weights))
            means = (test.mean[-1], test.mean_prediction(weights))
            results.append((cutoff, int(train.count), int(test.count), *rmses, *means))
    schema = (
        "cutoff_year int, train_count bigint, test_count bigint, "
        "train_rmse double, test_rmse double, mean_label double, mean_prediction double"
    )
    return create_small_table(df.sparkSession, results, schema)
