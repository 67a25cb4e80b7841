"""A feature matrix with a train/test split, used as the input to training runs and experiments."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Semaphore
from typing import Self

from pyspark.sql import DataFrame

from echosift.ml.classifier import DetectionClassifier
from echosift.ml.features import FeatureModel, build_training_matrix
from echosift.ml.trees import Settings, create_fit_semaphore, score_models
from echosift.ml.trials import TrialLog
from echosift.ml.tuning import Grid, SearchResult, grid_search
from echosift.operators.splits import HOLDOUT_RATIOS, in_split, stratified_split
from echosift.schema import DEFAULT_SEED
from echosift.session import run_concurrently, materialize


@dataclass(frozen=True)
class Holdout:
    """The materialized features of labelled detections, with ``split`` set to ``train`` or ``test``."""

    matrix: DataFrame
    features: FeatureModel

    @classmethod
    def of(
        cls,
        detections: DataFrame,
        track_context: str = "track",
        ratios: Mapping[str, float] = HOLDOUT_RATIOS,
        seed: int = DEFAULT_SEED,
    ) -> Self:
        """Build features for the labelled detections and apply a stratified random split."""
        matrix, features = build_training_matrix(detections, track_context)
        return cls(stratified_split(matrix, ratios, seed), features)

    @classmethod
    def of_split(
        cls,
        detections: DataFrame,
        track_context: str = "track",
        keep: Sequence[str] = (),
    ) -> Self:
        """Build features for detections that already have a ``split`` column. Track statistics span both splits."""
        return cls(
            *build_training_matrix(detections, track_context, keep=["split", *keep])
        )

    @property
    def train(self) -> DataFrame:
        return self.matrix.filter(in_split("train"))

    @property
    def test(self) -> DataFrame:
        return self.matrix.filter(in_split("test"))

    def fit(self, *settings: Settings) -> DetectionClassifier:
        """Fit ensembles with fixed hyperparameters on the train split."""
        return DetectionClassifier.fit(self.train, self.features, settings)

    def tune(
        self,
        grids: Sequence[Grid],
        slots: Semaphore | None = None,
        log: TrialLog = TrialLog(),
    ) -> tuple[DetectionClassifier, dict[str, SearchResult]]:
        """Run each grid search on the train split. Return the refitted best models and the results by model name."""
        # A single search refits after its last trial. With several, a refit on all rows may overlap with any other fit.
        if slots is None and len(grids) > 1:
            slots = create_fit_semaphore(self.train)
        run_search = partial(
            grid_search, self.train, self.features.names, slots=slots, log=log
        )
        results = run_concurrently(self.matrix.sparkSession, run_search, grids)
        searches = {search.best.name: search for search in results}
        return (
            DetectionClassifier(
                self.features, {name: search.model for name, search in searches.items()}
            ),
            searches,
        )

    def scores(self, classifier: DetectionClassifier) -> DataFrame:
        """Every row's ``target_probability`` by every ``model``."""
        return score_models(
            self.matrix, classifier.models, ["detection_id", "label", "split"]
        )

    def test_scores(self, classifier: DetectionClassifier) -> DataFrame:
        """Return the test split scores, materialized for reuse across metrics."""
        return materialize(self.scores(classifier).filter(in_split("test")))
