"""Registry for looking up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs import (
    dimensions,
    estimates,
    facts,
    learning,
    loads,
    quality,
    reports,
    staging,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    loads,
    staging,
    dimensions,
    facts,
    quality,
    reports,
    estimates,
    learning,
    streams,
)


def all_jobs() -> dict[str, Job]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
