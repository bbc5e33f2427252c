"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from matinee.plans import (
    catalog,
    clustering,
    documents,
    enrichment,
    evaluation,
    features,
    insights,
    profiling,
    ratings,
    recommendations,
    similarity,
    training,
)
from matinee.streaming import charts, descriptions, serving
from matinee.streaming import ratings as rating_streams

Job = Callable[..., DataFrame]

MODULES = (
    profiling,
    documents,
    catalog,
    enrichment,
    ratings,
    insights,
    training,
    evaluation,
    recommendations,
    similarity,
    features,
    clustering,
    rating_streams,
    charts,
    serving,
    descriptions,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` whose first two parameters are ``spark`` and ``source``."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


JOBS: dict[str, Job] = {
    name: job for module in MODULES for name, job in discover_jobs(module).items()
}
