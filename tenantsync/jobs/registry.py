"""Registry for looking up jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tenantsync.jobs import (
    audits,
    consolidation,
    estimates,
    extracts,
    loads,
    publishing,
    recovery,
    replication,
    reports,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name. Every public function defined in a job module is a job."""
    modules = (
        extracts,
        loads,
        replication,
        consolidation,
        publishing,
        recovery,
        audits,
        reports,
        streams,
        estimates,
    )
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
