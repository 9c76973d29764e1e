"""Registry of jobs by name, used by the CLI and other launchers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from formguide.plans import (
    evaluation,
    experiments,
    features,
    ingest,
    names,
    outlook,
    quality,
    ratings,
    refresh,
    training,
    viewing,
)
from formguide.streaming import monitors, stores

_MODULES = (
    ingest,
    ratings,
    features,
    quality,
    names,
    experiments,
    training,
    evaluation,
    viewing,
    outlook,
    refresh,
    stores,
    monitors,
)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find the public ``(spark, data_dir, ...) -> DataFrame`` functions defined in ``modules``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


JOBS = discover_jobs(*_MODULES)
