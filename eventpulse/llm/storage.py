"""Persist fitted models and completed results so that later runs can reuse them.

Paths may be on any file system that Spark can write to. Existing data is never overwritten.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, is_dataclass
from typing import Any, TypeVar, get_args, get_origin, get_type_hints

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from eventpulse.session import list_folder, materialize, path_exists, scratch_scope

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    """Write a ``ToxicityModel``, ``QualityModel`` or ``SecretFormats`` to the new folder ``path``.

    The model is serialized as JSON rather than pickled, so loading it can't execute arbitrary code.
    """
    row = (
        type(model).__name__,
        json.dumps(asdict(model), default=lambda array: array.tolist()),
    )
    spark.createDataFrame([row], "kind string, parameters string").coalesce(
        1
    ).write.parquet(path)


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load the ``model_class`` instance that ``save_model`` wrote to ``path``."""
    row = spark.read.parquet(path).first()
    if row.kind != model_class.__name__:
        raise ValueError(f"{path} holds a {row.kind}, not a {model_class.__name__}.")
    return _deserialize(model_class, json.loads(row.parameters))


def _deserialize(target_type: Any, value: Any) -> Any:
    if is_dataclass(target_type):
        field_types = get_type_hints(target_type)
        return target_type(
            **{
                name: _deserialize(field_types[name], item)
                for name, item in value.items()
            }
        )
    if target_type is np.ndarray:
        return np.array(value, float)
    origin = get_origin(target_type)
    type_args = get_args(target_type)
    if origin is dict:
        return {key: _deserialize(type_args[1], item) for key, item in value.items()}
    if origin is list:
        return [_deserialize(type_args[0], item) for item in value]
    return tuple(value) if origin is tuple else value


def read_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the completed result in ``folder``, computing and writing it first if there is none.

    Each attempt writes to its own subfolder and is complete only once it has a ``_SUCCESS`` marker.
    Intermediate results of ``compute`` are released as soon as its output is written.
    """
    for attempt in sorted(list_folder(spark, folder)):
        if path_exists(spark, f"{folder}/{attempt}/_SUCCESS"):
            return spark.read.parquet(f"{folder}/{attempt}")
    with scratch_scope():
        return materialize(compute(), f"{folder}/attempt-{uuid.uuid4().hex}")
