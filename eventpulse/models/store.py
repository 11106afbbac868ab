"""Versioned model store. Each fit appends a version, and scoring loads the latest."""

from __future__ import annotations

import dataclasses
import json
from typing import Any, TypeVar

from pyspark.sql import functions as F

from eventpulse.sources.tables import Table, by_day
from eventpulse.sources.warehouse import Warehouse

Model = TypeVar("Model")

MODELS = Table(
    "models",
    {"model_name": "STRING", "fitted_at": "TIMESTAMP", "parameters": "STRING"},
    by_day("fitted_at"),
)


def save_model(warehouse: Warehouse, name: str, model: Any) -> None:
    """Serialize the dataclass ``model`` and append it as the latest version of ``name``."""
    version = warehouse.spark.range(1, numPartitions=1).select(
        F.lit(name).alias("model_name"),
        F.current_timestamp().alias("fitted_at"),
        F.lit(json.dumps(dataclasses.asdict(model))).alias("parameters"),
    )
    warehouse.append(MODELS, version)


def load_model(warehouse: Warehouse, name: str, model_cls: type[Model]) -> Model:
    """Return the latest version of ``name`` as an instance of the dataclass ``model_cls``."""
    versions = warehouse.read(MODELS).filter(F.col("model_name") == name)
    latest = versions.orderBy("fitted_at", ascending=False).first()
    if latest is None:
        raise LookupError(
            f"No model named {name!r} has been saved in {warehouse.namespace}."
        )
    return model_cls(**json.loads(latest.parameters))
