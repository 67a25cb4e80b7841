"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from echosift.plans import (
    datasets,
    evaluation,
    features,
    models,
    motion,
    profiling,
    signatures,
    splits,
    streams,
)


class Query(NamedTuple):
    """A query function and its equivalent DuckDB SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def queries() -> dict[str, Query]:
    """Discover all public functions in the query modules that return a DataFrame, keyed by name."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in (
            datasets,
            features,
            profiling,
            splits,
            motion,
            signatures,
            models,
            evaluation,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
