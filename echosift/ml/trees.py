"""Hyperparameters, training, scoring and inspection for gradient-boosted trees and random forests."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from threading import Semaphore
from typing import ClassVar, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    inline,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from echosift.functions.labels import has_label
from echosift.ml.scaling import PopulationScaler
from echosift.schema import DEFAULT_SEED, TARGET
from echosift.session import (
    MAX_CONCURRENT_ACTIONS,
    materialize,
    ensure_checkpoint_dir,
    with_shuffle_reuse,
)
from echosift.sources.files import ScratchFolder

logger = logging.getLogger(__name__)

# MLlib's maximum tree depth, used to mean "unlimited".
DEEPEST = 30
MAX_ROWS_PER_TASK = 250_000
# Small training sets are still split across up to this many tasks.
SMALL_FIT_TASKS = 8
# At or above this many rows per possible leaf in a task, send the trees to the task instead of caching node ids.
UNCACHED_ROWS_PER_LEAF = 64
# Boosting runs one job per tree level. From this many levels, materializing is cheaper than resending the query plan.
LONG_FIT_LEVELS = 200

_VALIDATES = "validates"


@dataclass(frozen=True, order=True)
class BoostedTrees:
    """Hyperparameters for gradient-boosted trees with logistic loss.

    Setting ``validation_share`` holds out roughly that fraction of the training rows for early stopping. Boosting then
    stops before ``rounds`` at the first tree whose relative reduction in validation loss is below ``min_improvement``.
    """

    name: ClassVar[str] = "boosted_trees"
    min_rows_per_task: ClassVar[int] = 20_000

    max_depth: int = 5
    rounds: int = 200
    learning_rate: float = 0.1
    row_rate: float = 0.9
    feature_rate: float = 0.9
    standardize: bool = True
    seed: int = DEFAULT_SEED
    validation_share: float = 0.0
    min_improvement: float = 0.001

    def __post_init__(self) -> None:
        if not 0 <= self.validation_share < 1:
            raise ValueError(
                f"The validation share must be at least 0 and below 1, not {self.validation_share}."
            )

    def estimator(self) -> GBTClassifier:
        early_stopping_params = {
            "validationIndicatorCol": _VALIDATES,
            "validationTol": self.min_improvement,
        }
        return GBTClassifier(
            lossType="logistic",
            maxDepth=self.max_depth,
            maxIter=self.rounds,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_rate,
            featureSubsetStrategy=str(float(self.feature_rate)),
            checkpointInterval=20,
            seed=self.seed,
            **(early_stopping_params if self.validation_share else {}),
        )

    def validates(self) -> Column:
        """Return the validation indicator for early stopping. It depends only on the row id and the seed."""
        uniform_hash = (
            xxhash64(lit(f"validation:{self.seed}"), "detection_id") / 2.0**64 + 0.5
        )
        return uniform_hash < self.validation_share


@dataclass(frozen=True, order=True)
class RandomForest:
    """Hyperparameters for a random forest. ``features_per_split`` is ``sqrt``, ``log2`` or ``all``."""

    name: ClassVar[str] = "random_forest"
    min_rows_per_task: ClassVar[int] = 4_000

    max_depth: int = 10
    min_leaf_rows: int = 2
    trees: int = 200
    features_per_split: str = "sqrt"
    standardize: bool = False
    seed: int = DEFAULT_SEED

    def estimator(self, rows_per_task: int = 0) -> RandomForestClassifier:
        """Build the estimator. ``rows_per_task`` controls node id caching, which does not affect the fitted trees.

        Caching avoids sending the trees to every task, but stores one id per row and tree, rewritten at each level.
        """
        return RandomForestClassifier(
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            numTrees=self.trees,
            featureSubsetStrategy=self.features_per_split,
            cacheNodeIds=rows_per_task < UNCACHED_ROWS_PER_LEAF * 2**self.max_depth,
            checkpointInterval=20,
            seed=self.seed,
        )


Settings = BoostedTrees | RandomForest

MODEL_NAMES = (BoostedTrees.name, RandomForest.name)
STANDARD_MODELS = (BoostedTrees(), RandomForest())
# Individual returns carry little information, so small ensembles score them as well as large ones do.
COMPACT_MODELS = (
    BoostedTrees(max_depth=4, rounds=20, learning_rate=0.3),
    RandomForest(max_depth=8, trees=40),
)
MINIMAL_FOREST = RandomForest(trees=100, standardize=True)


class TrainingData(NamedTuple):
    """Training rows in MLlib format and their preprocessing stages. Reusable across ensembles of the same type."""

    stages: list[Transformer]
    rows: DataFrame
    rows_per_task: int = 0
    is_stored: bool = False

    @classmethod
    def of(cls, matrix: DataFrame, features: Sequence[str], settings: Settings) -> Self:
        """Vectorize and repartition a labelled feature matrix for ``settings``, fitting a scaler if configured."""
        count = matrix.count()
        stages, input_columns = [], list(features)
        if settings.standardize:
            input_columns = [f"scaled_{name}" for name in features]
            stages.append(PopulationScaler(features, input_columns).fit(matrix))
        # array_to_vector gives the same vectors as VectorAssembler with fewer conversions. Build them before the
        # shuffle, because MLlib evaluates everything after it three times.
        vector = array_to_vector(array(*input_columns)).alias("features")
        scaled = PipelineModel(stages).transform(matrix)
        labelled = scaled.select(
            "detection_id", vector, as_label_column(has_label(TARGET), 2)
        )
        stages.append(VectorAssembler(inputCols=input_columns, outputCol="features"))
        rows = repartition_for_training(labelled, "detection_id", settings, count)
        return cls(stages, rows, count // _task_count(count, settings))

    def stored(self) -> Self:
        """Return a copy with the rows materialized for reuse across fits, preserving partitioning and order."""
        return self._replace(rows=materialize(self.rows), is_stored=True)

    def fit(self, settings: Settings) -> PipelineModel:
        """Fit one ensemble on all rows."""
        logger.info("Fitting %s", settings)
        rows = self.rows
        if isinstance(settings, BoostedTrees) and settings.validation_share:
            rows = rows.withColumn(_VALIDATES, settings.validates())
            if rows.select(_VALIDATES).distinct().count() < 2:
                raise ValueError(
                    "There are too few rows to both learn from some and validate on others."
                )
        if not self.is_stored:
            # MLlib plans its input twice for boosting and four times for a forest, and each plan runs its own shuffles.
            rows = with_shuffle_reuse(rows)
        kwargs = (
            {"rows_per_task": self.rows_per_task}
            if isinstance(settings, RandomForest)
            else {}
        )
        ensemble = fit_ensemble(
            settings.estimator(**kwargs).setLabelCol("y").setPredictionCol("y_pred"),
            rows,
        )
        return PipelineModel([*self.stages, ensemble])


def fit(
    settings: Settings, matrix: DataFrame, features: Sequence[str]
) -> PipelineModel:
    """Fit one ensemble, and its scaler if configured, on all rows of a labelled feature matrix."""
    training_data = TrainingData.of(matrix, features, settings)
    is_long_fit = (
        isinstance(settings, BoostedTrees)
        and settings.rounds * settings.max_depth >= LONG_FIT_LEVELS
    )
    return (training_data.stored() if is_long_fit else training_data).fit(settings)


def fit_ensemble(estimator: Estimator, rows: DataFrame) -> Model:
    """Fit an MLlib ensemble and return a copy without the training summary.

    A forest's summary references the session, which cannot be serialized for scoring once it has observed any metrics.
    """
    return estimator.fit(rows).copy()


def create_fit_semaphore(
    matrix: DataFrame, limit: int | None = None, share: float = 1.0
) -> Semaphore:
    """Create a semaphore capping concurrent fits at ``limit``, by default as many as the cluster can cache data for.

    ``share`` is the fraction of the matrix that each fit trains on.
    """
    if limit is None:
        row_capacity = (
            4 * matrix.sparkSession.sparkContext.defaultParallelism * MAX_ROWS_PER_TASK
        )
        limit = min(
            max(row_capacity // max(int(matrix.count() * share), 1), 1),
            MAX_CONCURRENT_ACTIONS,
        )
    if limit < 1:
        raise ValueError(f"At least one fit must be allowed at a time, not {limit}.")
    return Semaphore(limit)


def repartition_for_training(
    rows: DataFrame, id_column: str, settings: Settings, count: int | None = None
) -> DataFrame:
    """Repartition rows evenly and sort them, so the layout depends only on the data and not on the cluster.

    MLlib samples rows by position within a partition. With this layout, a seed gives the same model on any cluster and
    a partition recomputed after executor loss gets the same sample. Providing ``count`` saves a pass over the data.
    """
    count = rows.count() if count is None else count
    if not count:
        raise ValueError("There are no labelled rows to learn from.")
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.repartition(
        _task_count(count, settings), id_column
    ).sortWithinPartitions(id_column)


def as_label_column(class_index: Column, num_classes: int) -> Column:
    """Build the label column ``y``. Class count metadata saves MLlib a pass and preserves classes with no rows."""
    return class_index.cast("double").alias(
        "y", metadata={"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    )


def with_probability(
    matrix: DataFrame, model: PipelineModel, output: str = "target_probability"
) -> DataFrame:
    """Add a column with the fitted ensemble's predicted probability that each row is a target."""
    return model.transform(matrix).select(
        *matrix.columns, vector_to_array("probability")[1].alias(output)
    )


def score_models(
    matrix: DataFrame, models: Mapping[str, PipelineModel], keep: Sequence[str]
) -> DataFrame:
    """One row per input row and ``model`` with its ``target_probability``, from a single pass over the input."""
    scores = []
    for index, (name, model) in enumerate(models.items()):
        matrix = with_probability(matrix, model, f"_probability_{index}")
        scores.append(
            struct(
                lit(name).alias("model"),
                col(f"_probability_{index}").alias("target_probability"),
            )
        )
    return matrix.select(*keep, inline(array(*scores)))


def top_features(
    model: PipelineModel, features: Sequence[str], count: int = 15
) -> list[tuple[str, float]]:
    """Return the top ``count`` features by impurity-based importance, breaking ties by feature order."""
    importances = zip(
        features, model.stages[-1].featureImportances.toArray().tolist(), strict=True
    )
    return sorted(importances, key=lambda pair: -pair[1])[:count]


def with_staged_log_odds(
    matrix: DataFrame, boosted: PipelineModel, rounds: Sequence[int]
) -> DataFrame:
    """Return one row per input row and value in ``rounds``, with the target ``log_odds`` after that many rounds.

    Boosting only appends trees, so every shorter model is a prefix of the full one. MLlib finds each row's leaf in
    every tree, and the leaf values are summed cumulatively. Round counts beyond the last tree use the full model.
    """
    *preprocessing, ensemble = boosted.stages
    leaf_values, leaf_offsets = _leaf_log_odds(matrix.sparkSession, ensemble)
    round_indices = np.minimum(rounds, len(leaf_offsets)) - 1

    @arrow_udf("array<double>")
    def compute_log_odds(leaves: pa.Array) -> pa.Array:
        leaf_indices = (
            leaves.flatten().to_numpy().astype(int).reshape(-1, len(leaf_offsets))
        )
        log_odds = leaf_values[leaf_offsets + leaf_indices].cumsum(axis=1)[
            :, round_indices
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(log_odds) + 1) * len(round_indices), log_odds.ravel()
        )

    leaf_params = {
        ensemble.predictionCol: "",
        ensemble.probabilityCol: "",
        ensemble.leafCol: "leaves",
    }
    leaves_df = ensemble.transform(
        PipelineModel(preprocessing).transform(matrix), leaf_params
    )
    exploded_log_odds = posexplode(compute_log_odds(vector_to_array("leaves"))).alias(
        "rounds", "log_odds"
    )
    staged_df = leaves_df.select(*matrix.columns, exploded_log_odds)
    return staged_df.withColumn("rounds", lit(np.array(rounds, "int32"))[col("rounds")])


def _task_count(rows: int, settings: Settings) -> int:
    return max(
        2,
        min(rows // settings.min_rows_per_task, SMALL_FIT_TASKS),
        math.ceil(rows / MAX_ROWS_PER_TASK),
    )


def _leaf_log_odds(
    spark: SparkSession, ensemble: GBTClassificationModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's log-odds contribution and each tree's leaf offset. Only a saved model exposes its nodes."""
    model_path = f"{ScratchFolder(spark, ensure_checkpoint_dir(spark)).path}/ensemble"
    ensemble.save(model_path)
    nodes = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    leaves = sorted(
        nodes.filter("leftChild < 0").select("treeID", "id", "prediction").collect()
    )
    tree_ids, _, predictions = map(np.array, zip(*leaves))
    return 2 * np.array(ensemble.treeWeights)[tree_ids] * predictions, np.flatnonzero(
        np.diff(tree_ids, prepend=-1)
    )
