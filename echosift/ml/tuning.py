"""Grid search and cross-validation. Each fit is distributed, and independent fits run concurrently."""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import product
from statistics import fmean
from threading import Semaphore

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, stddev_pop

from echosift.ml import trees
from echosift.ml.trees import (
    DEEPEST,
    STANDARD_MODELS,
    BoostedTrees,
    TrainingData,
    RandomForest,
    Settings,
)
from echosift.ml.trials import Trial, TrialLog
from echosift.operators.metrics import (
    CONFUSION_COLUMNS,
    binary_metrics,
    confusion_matrix,
    with_metrics,
)
from echosift.operators.splits import stratified_kfold
from echosift.session import run_concurrently

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Grid:
    """A hyperparameter grid for one model type, with the number of cross-validation folds."""

    points: tuple[Settings, ...]
    folds: int

    @classmethod
    def over(cls, base: Settings, folds: int, **param_values: Sequence) -> "Grid":
        """Build a grid from the Cartesian product of ``param_values``, taking other settings from ``base``."""
        combinations = (
            dict(zip(param_values, values, strict=True))
            for values in product(*param_values.values())
        )
        return cls(
            tuple(replace(base, **combination) for combination in combinations), folds
        )

    @property
    def fit_share(self) -> float:
        """The fraction of rows used for training in each trial."""
        return 1 - 1 / self.folds

    def seeded(self, seed: int) -> "Grid":
        """Return a copy of the grid with the given random seed."""
        return replace(
            self, points=tuple(replace(point, seed=seed) for point in self.points)
        )

    def stopping_early(self, validation_fraction: float) -> "Grid":
        """Return the grid with early stopping on the given fraction of training rows. Only affects boosted trees."""
        if not isinstance(self.points[0], BoostedTrees):
            return self
        return replace(
            self,
            points=tuple(
                replace(point, validation_share=validation_fraction)
                for point in self.points
            ),
        )


SMALL_BOOSTED_GRID = Grid.over(
    BoostedTrees(row_rate=0.8, feature_rate=0.8), 2, max_depth=(3, 5), rounds=(100, 200)
)
SMALL_FOREST_GRID = Grid.over(
    RandomForest(), 2, max_depth=(5, 10), min_leaf_rows=(1, 2), trees=(100, 200)
)
FULL_BOOSTED_GRID = Grid.over(
    BoostedTrees(),
    3,
    max_depth=(3, 5, 7),
    learning_rate=(0.01, 0.1, 0.2),
    rounds=(100, 200, 300),
    row_rate=(0.8, 0.9, 1.0),
    feature_rate=(0.8, 0.9, 1.0),
)
FULL_FOREST_GRID = Grid.over(
    RandomForest(),
    3,
    max_depth=(5, 10, 15, DEEPEST),
    min_leaf_rows=(1, 2, 4),
    trees=(100, 200, 300),
    features_per_split=("sqrt", "log2", "all"),
)
PRESETS = {
    "small": (SMALL_BOOSTED_GRID, SMALL_FOREST_GRID),
    "full": (FULL_BOOSTED_GRID, FULL_FOREST_GRID),
}


@dataclass(frozen=True)
class SearchResult:
    """The cross-validated F1 of each grid point, the best point, and its model refitted on all rows."""

    mean_f1: dict[Settings, float]
    best: Settings
    model: PipelineModel


def grid_search(
    matrix: DataFrame,
    features: Sequence[str],
    grid: Grid,
    slots: Semaphore | None = None,
    log: TrialLog = TrialLog(),
) -> SearchResult:
    """Find the grid point with the highest mean target-class F1 over stratified folds; ties go to the lowest settings.

    Training data is prepared once per fold, and boosting points that differ only in ``rounds`` share one fit.
    Fits already recorded in ``log`` are skipped, including the final refit, so a resumed search selects the same model.
    """
    spark, slots = matrix.sparkSession, slots or trees.create_fit_semaphore(
        matrix, share=grid.fit_share
    )
    folds_df = stratified_kfold(matrix, grid.folds)
    families = defaultdict(list)
    for point in sorted(grid.points):
        families[
            replace(point, rounds=0) if isinstance(point, BoostedTrees) else point
        ].append(point)
    # Schedule the most expensive trials first to avoid stragglers.
    trials = list(product(reversed(families.values()), range(grid.folds)))

    def build_tuning_trial(family: list[Settings], fold: int) -> Trial:
        return _build_trial("tuning", family, features, fold=fold, folds=grid.folds)

    def prepare_fold(fold: int) -> tuple[int, dict[bool, TrainingData]]:
        train = _split_by_fold(folds_df, fold)[0]
        by_scaling = {point.standardize: point for point in grid.points}
        return fold, {
            scaled: TrainingData.of(train, features, point).stored()
            for scaled, point in by_scaling.items()
        }

    pending_folds = {
        fold for family, fold in trials if not log.has(build_tuning_trial(family, fold))
    }
    training_data = dict(run_concurrently(spark, prepare_fold, pending_folds))

    def evaluate_fold(family: list[Settings], fold: int) -> dict[str, list[float]]:
        model = training_data[fold][family[-1].standardize].fit(family[-1])
        return {
            "f1": _evaluate_family_f1(model, family, _split_by_fold(folds_df, fold)[1])
        }

    def run_trial(trial: tuple[list[Settings], int]) -> dict[Settings, float]:
        with slots:
            return dict(
                zip(
                    trial[0],
                    log.outcome(
                        build_tuning_trial(*trial), lambda: evaluate_fold(*trial)
                    )["f1"],
                    strict=True,
                )
            )

    results = run_concurrently(spark, run_trial, trials)
    mean_f1 = {
        point: fmean(f1[point] for f1 in results if point in f1)
        for point in sorted(grid.points)
    }
    best = max(mean_f1, key=mean_f1.get)
    logger.info("The best mean F1 is %.4f, for %s", mean_f1[best], best)
    with slots:
        model = log.model(
            _build_trial("refit", [best], features),
            lambda: trees.fit(best, matrix, features),
        )
    return SearchResult(mean_f1, best, model)


def cross_validate(
    matrix: DataFrame,
    features: Sequence[str],
    models: Sequence[Settings] = STANDARD_MODELS,
    folds: int = 5,
    slots: Semaphore | None = None,
    log: TrialLog = TrialLog(),
) -> DataFrame:
    """Return confusion counts and F1 per model and held-out fold, with each model's F1 mean and population stddev."""
    spark, slots = matrix.sparkSession, slots or trees.create_fit_semaphore(matrix)
    folds_df = stratified_kfold(matrix, folds)

    def evaluate_fold(settings: Settings, fold: int) -> dict[str, int]:
        train, test = _split_by_fold(folds_df, fold)
        return (
            confusion_matrix(
                trees.with_probability(test, trees.fit(settings, train, features)), []
            )
            .first()
            .asDict()
        )

    def run_trial(trial: tuple[Settings, int]) -> tuple:
        settings, fold = trial
        trial_spec = _build_trial(
            "cross-validation", [settings], features, fold=fold, folds=folds
        )
        with slots:
            confusion_counts = log.outcome(trial_spec, lambda: evaluate_fold(*trial))
        return (
            settings.name,
            fold,
            *(confusion_counts[name] for name in CONFUSION_COLUMNS),
        )

    schema = ", ".join(
        ["model string", "fold int", *(f"{name} bigint" for name in CONFUSION_COLUMNS)]
    )
    counts = run_concurrently(spark, run_trial, product(models, range(folds)))
    fold_metrics = with_metrics(spark.createDataFrame(counts, schema))
    model_window = Window.partitionBy("model")
    return fold_metrics.select(
        "model",
        "fold",
        (F.sum("row_count").over(model_window) - col("row_count")).alias("train_rows"),
        col("row_count").alias("test_rows"),
        (col("tp") + col("fn")).alias("test_targets"),
        "tp",
        "fp",
        "fn",
        "f1",
        avg("f1").over(model_window).alias("mean_f1"),
        stddev_pop("f1").over(model_window).alias("std_f1"),
    )


def _split_by_fold(folds_df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    return folds_df.filter(col("fold") != fold), folds_df.filter(col("fold") == fold)


def _build_trial(
    purpose: str, points: Sequence[Settings], features: Sequence[str], **fold_info: int
) -> Trial:
    settings = [asdict(point) for point in points]
    return {
        "purpose": purpose,
        "model": points[0].name,
        "points": settings,
        "features": list(features),
        **fold_info,
    }


def _evaluate_family_f1(
    model: PipelineModel, family: list[Settings], test: DataFrame
) -> list[float]:
    if len(family) == 1:
        return [binary_metrics(trees.with_probability(test, model), []).first().f1]
    staged = trees.with_staged_log_odds(test, model, [point.rounds for point in family])
    scores = staged.withColumn("target_probability", 1 / (1 + exp(-col("log_odds"))))
    f1 = dict(binary_metrics(scores, ["rounds"]).select("rounds", "f1").collect())
    return [f1.get(point.rounds, 0.0) for point in family]
