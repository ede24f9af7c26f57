"""What all batch and streaming jobs have in common."""

import inspect
import logging
from collections.abc import Callable
from functools import wraps
from typing import Any, Concatenate, ParamSpec, TypeVar

from pyspark.sql import DataFrame, SparkSession

from tillwright.session import configure
from tillwright.storage import paths_overlap

# Maps names to figures, or to DataFrames where a result grows with the data. A true `failed` marks a failed run.
Report = dict[str, Any]

_Arguments = ParamSpec("_Arguments")
_Result = TypeVar("_Result", bound=Report | None)
_Job = Callable[Concatenate[SparkSession, _Arguments], _Result]


def get_report_metrics(report: Report) -> Report:
    """A report without its tables."""
    return {
        name: value
        for name, value in report.items()
        if not isinstance(value, DataFrame)
    }


def _require_separate_paths(spark: SparkSession, arguments: dict[str, Any]) -> None:
    """An output around the input could replace it, and one inside it would be read as input by the next run."""
    others = {name: path for name, path in arguments.items() if name.endswith("_path")}
    input_path = others.pop("input_path", None)
    for name, path in others.items():
        if input_path and paths_overlap(spark, input_path, path):
            raise ValueError(
                f"input_path {input_path} and {name} {path} must not overlap."
            )


def job(function: _Job[_Arguments, _Result]) -> _Job[_Arguments, _Result]:
    """Check a job's paths and give its session the default settings, then run it and log its figures."""

    @wraps(function)
    def run(
        spark: SparkSession, *args: _Arguments.args, **kwargs: _Arguments.kwargs
    ) -> _Result:
        _require_separate_paths(
            spark, inspect.signature(function).bind(spark, *args, **kwargs).arguments
        )
        report = function(configure(spark), *args, **kwargs)
        reported = get_report_metrics(report or {})
        level = logging.WARNING if reported.get("failed") else logging.INFO
        logging.getLogger(function.__module__).log(
            level, "%s: %s", function.__name__, reported
        )
        return report

    return run
