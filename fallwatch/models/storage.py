"""Persist fitted model parameters as small, human-readable JSON files."""

from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession

from fallwatch import files
from fallwatch.session import new_scratch_path


class PersistenceMixin:
    """Adds ``save`` and ``load`` to dataclasses with JSON-serialisable fields."""

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**files.read_json(spark, path))


def new_model_path(spark: SparkSession, model_name: str) -> str:
    """Return a new model path in the shared scratch directory for a one-off run."""
    return f"{new_scratch_path(spark, model_name)}/model.json"
