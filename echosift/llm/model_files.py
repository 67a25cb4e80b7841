"""Persist trained models so that later loads of a corpus are scored consistently with the first.

A model is stored as a directory, with arrays in NumPy format, DataFrames in Parquet and all other fields in JSON.
Loading a model does not execute any stored code.
"""

import io
import json
from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from echosift.sources.files import (
    read_bytes,
    read_text,
    replacing,
    write_bytes,
    write_json,
)

_METADATA_FILE = "model.json"
_ARRAYS_FILE = "arrays.npz"


def save_model(
    spark: SparkSession, path: str, kind: str, fields: Mapping[str, Any]
) -> None:
    """Save ``fields`` to the directory ``path``, replacing any existing model only after the write completes."""
    arrays = {
        name: value for name, value in fields.items() if isinstance(value, np.ndarray)
    }
    tables = {
        name: value for name, value in fields.items() if isinstance(value, DataFrame)
    }
    json_fields = {
        name: value for name, value in fields.items() if name not in arrays | tables
    }
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    with replacing(spark, path) as staging_dir:
        write_bytes(spark, f"{staging_dir}/{_ARRAYS_FILE}", buffer.getvalue())
        for name, df in tables.items():
            df.write.parquet(f"{staging_dir}/{name}")
        write_json(
            spark,
            f"{staging_dir}/{_METADATA_FILE}",
            {"kind": kind, "fields": json_fields, "tables": list(tables)},
        )


def load_model(spark: SparkSession, path: str, kind: str) -> dict[str, Any]:
    """Load the fields written by `save_model`. Raise ``ValueError`` if the stored ``kind`` does not match."""
    metadata = json.loads(read_text(spark, f"{path}/{_METADATA_FILE}"))
    if metadata["kind"] != kind:
        raise ValueError(
            f"{path} holds a model of the kind {metadata['kind']}, not {kind}."
        )
    tables = {
        name: spark.read.parquet(f"{path}/{name}")
        for name in metadata.get("tables", [])
    }
    return (
        metadata["fields"]
        | tables
        | dict(np.load(io.BytesIO(read_bytes(spark, f"{path}/{_ARRAYS_FILE}"))))
    )
