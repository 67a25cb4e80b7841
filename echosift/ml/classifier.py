"""Train, save, load and score with fitted models bundled with their preprocessing."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from echosift.functions.labels import calls_target, confidence, prediction
from echosift.functions.times import format_iso
from echosift.ml import trees
from echosift.ml.features import FeatureModel, build_training_matrix
from echosift.ml.trees import COMPACT_MODELS, MODEL_NAMES, Settings
from echosift.operators.cleaning import normalize_returns
from echosift.operators.signatures import TYPICAL_BANDS, classify_by_typical_band
from echosift.schema import DETECTION_TYPES, EXCHANGE_COLUMN_NAMES, MEASUREMENTS
from echosift.session import run_concurrently
from echosift.sources import files

logger = logging.getLogger(__name__)

SCORE_COLUMNS = (
    "prediction",
    "confidence",
    "clutter_probability",
    "target_probability",
)
MANUAL_TRACK = "MANUAL_0001"


@dataclass(frozen=True)
class DetectionClassifier:
    """A feature stage and the ensembles that use it, keyed by name. The first ensemble is the primary model."""

    features: FeatureModel | None = None
    models: Mapping[str, PipelineModel] = field(default_factory=dict)

    @classmethod
    def train(
        cls,
        detections: DataFrame,
        settings: Sequence[Settings] = COMPACT_MODELS,
        track_context: str = "row",
    ) -> Self:
        """Fit on all labelled detections. Use the ``row`` context for models that will score returns individually."""
        return cls.fit(*build_training_matrix(detections, track_context), settings)

    @classmethod
    def fit(
        cls, matrix: DataFrame, features: FeatureModel, settings: Sequence[Settings]
    ) -> Self:
        """Fit each ensemble on a feature matrix produced by ``features``."""
        models = run_concurrently(
            matrix.sparkSession,
            lambda cfg: trees.fit(cfg, matrix, features.names),
            settings,
        )
        return cls(
            features,
            {cfg.name: model for cfg, model in zip(settings, models, strict=True)},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved classifier, skipping missing models. Check `is_fitted` to see whether any were found."""
        saved_names = [
            name for name in MODEL_NAMES if files.exists(spark, f"{path}/{name}")
        ]
        for name in sorted(set(MODEL_NAMES) - set(saved_names)):
            logger.info("There is no %s model in %s; skipping it.", name, path)
        if not saved_names:
            return cls()
        models = run_concurrently(
            spark, lambda name: PipelineModel.load(f"{path}/{name}"), saved_names
        )
        return cls(
            FeatureModel.load(f"{path}/features"),
            dict(zip(saved_names, models, strict=True)),
        )

    @property
    def is_fitted(self) -> bool:
        """Whether at least one model is available for scoring."""
        return bool(self.models)

    def save(self, path: str) -> None:
        """Save the feature stage and each model with its scaler, overwriting any classifier at ``path``."""
        self._require_fitted()
        spark = SparkSession.active()
        artifacts = {"features": self.features, **self.models}
        with files.replacing(spark, path) as staging_dir:
            run_concurrently(
                spark,
                lambda name: artifacts[name].save(f"{staging_dir}/{name}"),
                artifacts,
            )

    def for_lone_returns(self) -> Self:
        """Return a classifier with the same models that treats each return as a singleton track."""
        self._require_fitted()
        return type(self)(self.features.for_lone_returns(), self.models)

    def score(self, returns: DataFrame, model: str | None = None) -> DataFrame:
        """Score a batch or streaming DataFrame of returns with one model, defaulting to the primary model.

        The measurements are replaced by `SCORE_COLUMNS`. Other columns pass through, and no rows are dropped.
        """
        self._require_fitted()
        model = model or next(iter(self.models))
        if model not in self.models:
            raise ValueError(
                f"There is no model {model!r}. Choose from {list(self.models)}."
            )
        scored = trees.with_probability(
            self.features.transform(returns), self.models[model]
        )
        return _with_predictions(scored.drop(*self.features.names))

    def score_all(self, returns: DataFrame) -> DataFrame:
        """Like `score`, with one row per return and ``model``, and whether the ``models_agree`` on the return."""
        scored = self._side_by_side(returns)
        passthrough = [name for name in scored.columns if name not in self.models]
        return _with_predictions(
            scored.unpivot(
                passthrough, list(self.models), "model", "target_probability"
            )
        )

    def assess(self, returns: DataFrame) -> DataFrame:
        """Build the full operator-facing assessment of each return, scored independently.

        The measurements are replaced by each model's prediction, ``models_agree``, and verdicts on whether range,
        cross-section, SNR and Doppler are typical of clutter or of targets. If a model is missing, its output columns
        and ``models_agree`` are null.
        """
        verdicts = {
            f"{parameter.partition('_')[0]}_verdict": classify_by_typical_band(
                parameter
            )
            for parameter in TYPICAL_BANDS
        }
        scored = self.for_lone_returns()._side_by_side(
            normalize_returns(returns).withColumns(verdicts)
        )
        passthrough = [
            name
            for name in scored.columns
            if name not in (*self.models, "models_agree", *verdicts)
        ]
        null_scores = {
            name: lit(None).cast("double")
            for name in MODEL_NAMES
            if name not in self.models
        }
        model_columns = [
            build_expr(name).alias(f"{prefix}_{suffix}")
            for prefix, name in zip(("boosted", "forest"), MODEL_NAMES, strict=True)
            for suffix, build_expr in {
                "prediction": prediction,
                "confidence": confidence,
                "probability": col,
            }.items()
        ]
        return scored.withColumns(null_scores).select(
            *passthrough, *model_columns, "models_agree", *verdicts
        )

    def score_one(
        self, detection: Mapping[str, Any], model: str | None = None
    ) -> dict[str, Any]:
        """Score a single detection keyed by internal or exchange column names. The timestamp is optional."""
        return (
            self.for_lone_returns()
            .score(_detection_to_df(detection), model)
            .select(*SCORE_COLUMNS)
            .first()
            .asDict()
        )

    def assess_one(self, detection: Mapping[str, Any]) -> dict[str, Any]:
        """`assess` a manually entered detection. The track id defaults to `MANUAL_TRACK` and the timestamp to now."""
        detection_df = _detection_to_df(
            detection, {"track_id": MANUAL_TRACK, "ts_iso": files.now_iso()}
        )
        return (
            self.assess(detection_df)
            .withColumn("ts", format_iso(col("ts")))
            .first()
            .asDict()
        )

    def check_scenarios(self, cases: DataFrame) -> DataFrame:
        """Score hand-written cases independently and check each model's prediction against ``expected_label``."""
        scored = self.for_lone_returns().score_all(cases)
        return scored.select(
            "case_id",
            "model",
            "case_name",
            "expected_label",
            "prediction",
            "confidence",
            "target_probability",
            (col("prediction") == col("expected_label")).alias("is_correct"),
        )

    def top_features(self, count: int = 15) -> DataFrame:
        """Return each model's most important features, ranked from 1."""
        self._require_fitted()
        ranked = [
            (name, rank, *feature)
            for name, model in self.models.items()
            for rank, feature in enumerate(
                trees.top_features(model, self.features.names, count), start=1
            )
        ]
        schema = "model string, importance_rank int, feature string, importance double"
        return SparkSession.active().createDataFrame(ranked, schema)

    def _side_by_side(self, returns: DataFrame) -> DataFrame:
        """Replace the measurements with a probability column per model and ``models_agree`` (null with one model)."""
        self._require_fitted()
        scored = self.features.transform(returns)
        for name, model in self.models.items():
            scored = trees.with_probability(scored, model, name)
        votes = sum(calls_target(name).cast("int") for name in self.models)
        models_agree = when(lit(len(self.models) > 1), votes.isin(0, len(self.models)))
        return scored.drop(*self.features.names).withColumn(
            "models_agree", models_agree
        )

    def _require_fitted(self) -> None:
        if not self.is_fitted:
            raise ValueError("No model has been fitted or loaded.")


def _detection_to_df(
    detection: Mapping[str, Any], defaults: Mapping[str, Any] | None = None
) -> DataFrame:
    values = dict(defaults or {})
    for name in ("track_id", *MEASUREMENTS, "ts_iso"):
        values |= {
            name: detection[key]
            for key in (EXCHANGE_COLUMN_NAMES[name], name)
            if key in detection
        }
    values |= {
        name: default
        for name, default in (defaults or {}).items()
        if values[name] is None
    }
    columns = [
        lit(value).try_cast(DETECTION_TYPES[name]).alias(name)
        for name, value in values.items()
    ]
    return SparkSession.active().range(1, numPartitions=1).select(*columns)


def _with_predictions(scored: DataFrame) -> DataFrame:
    prediction_columns = {
        "prediction": prediction(),
        "confidence": confidence(),
        "clutter_probability": 1 - col("target_probability"),
    }
    passthrough = [name for name in scored.columns if name not in SCORE_COLUMNS]
    return scored.withColumns(prediction_columns).select(*passthrough, *SCORE_COLUMNS)
