"""A persistent log of completed trials that lets an interrupted hyperparameter search resume."""

import hashlib
import json
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any, Self, TypeVar

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from echosift.operators.layout import table_digest
from echosift.sources import files

Outcome = TypeVar("Outcome")
Trial = Mapping[str, Any]


@dataclass(frozen=True)
class TrialLog:
    """Stores one JSON file per completed trial, keyed by a hash of all inputs that determine its outcome.

    Writes are atomic, so fits can finish concurrently and a run can be interrupted at any time. If ``folder`` is None,
    nothing is persisted.
    """

    spark: SparkSession | None = None
    folder: str | None = None

    @classmethod
    def of(cls, path: str, rows: DataFrame, **settings: Any) -> Self:
        """Return the log under ``path`` keyed by ``rows`` and ``settings``. Changing either selects a separate log."""
        return cls(
            rows.sparkSession,
            f"{path}/{_digest({'rows': table_digest(rows), **settings})}",
        )

    def has(self, trial: Trial) -> bool:
        """Return whether the trial is logged as completed."""
        return self.folder is not None and files.exists(self.spark, self._file(trial))

    def outcome(self, trial: Trial, run: Callable[[], Outcome]) -> Outcome:
        """Return the logged outcome if present; otherwise call ``run`` and log its JSON-serializable result."""
        if self.has(trial):
            return json.loads(files.read_text(self.spark, self._file(trial)))["outcome"]
        started, outcome = time.monotonic(), run()
        if self.folder is not None:
            entry = {
                **trial,
                "outcome": outcome,
                "seconds": time.monotonic() - started,
                "finished_at": files.now_iso(),
            }
            with files.appearing(self.spark, self._file(trial)) as staging_path:
                files.write_text(self.spark, staging_path, json.dumps(entry) + "\n")
        return outcome

    def model(self, trial: Trial, fit: Callable[[], PipelineModel]) -> PipelineModel:
        """Load the trial's saved model if present; otherwise call ``fit`` and save the fitted model."""
        if self.folder is None:
            return fit()
        path = f"{self.folder}/models/{_digest(trial)}"
        if files.exists(self.spark, path):
            return PipelineModel.load(path)
        model = fit()
        with files.appearing(self.spark, path) as staging_dir:
            model.save(staging_dir)
        return model

    def _file(self, trial: Trial) -> str:
        return f"{self.folder}/outcomes/{_digest(trial)}.json"


def _digest(payload: Trial) -> str:
    return hashlib.sha256(json.dumps(payload, sort_keys=True).encode()).hexdigest()[:32]
