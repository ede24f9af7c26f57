"""Model persistence and a weighted-sum helper for scoring."""

import json
from collections.abc import Iterable
from dataclasses import asdict
from typing import TypeVar

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write a dataclass model as a single line of JSON, overwriting `path`."""
    spark.range(1, numPartitions=1).select(F.lit(json.dumps(asdict(model)))).write.mode(
        "overwrite"
    ).text(path)


def load_model(spark: SparkSession, model_type: type[Model], path: str) -> Model:
    """Load a model written by `save_model`."""
    return model_type(**json.loads(spark.read.text(path).first().value))


def weighted_sum(
    columns: Iterable[Column], weights: Iterable[float], intercept: float = 0.0
) -> Column:
    return sum(
        (column * weight for column, weight in zip(columns, weights) if weight),
        F.lit(intercept),
    )
