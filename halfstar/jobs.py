"""Registry of jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from halfstar.plans import (
    effects,
    factors,
    genres,
    holdouts,
    ingest,
    items,
    overview,
    predictions,
    report,
    study,
    tuning,
    users,
    years,
)
from halfstar.streaming import jobs as streams

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    ingest,
    overview,
    years,
    items,
    users,
    genres,
    report,
    holdouts,
    tuning,
    study,
    effects,
    predictions,
    factors,
    streams,
)


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' public functions whose first parameters are ``spark, data_dir``, keyed by name."""
    return {
        name: func
        for module in _JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and not name.startswith("_")
        and func.__module__ == module.__name__
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }
