"""Job registry, used by the CLI and other generic runners to look up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from revtrail.jobs import (
    activity,
    change_logs,
    estimates,
    extracts,
    field_statistics,
    findings,
    habits,
    integrity,
    lineage,
    maintenance,
    point_in_time,
    predictions,
    recovery,
    report_quality,
    reports,
    saved_histories,
    saved_reports,
    saved_runs,
)
from revtrail.steps import assembling, comparing, joining
from revtrail.streaming import landing, monitors

Job = Callable[..., DataFrame]

JOB_MODULES = (
    reports,
    report_quality,
    extracts,
    saved_histories,
    saved_reports,
    saved_runs,
    change_logs,
    point_in_time,
    maintenance,
    integrity,
    findings,
    recovery,
    activity,
    field_statistics,
    lineage,
    estimates,
    predictions,
    habits,
    landing,
    monitors,
    joining,
    comparing,
    assembling,
)


def all_jobs() -> dict[str, Job]:
    """Return the public ``(spark, source, ...)`` functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }
