"""All named jobs of the library, by name, for runners and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logtally.plans import access_lines, activity, counters, events, lookup, reports, streams, topic, visitors

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job taking (spark, data_dir), keyed by the job's function name."""
    modules = (events, lookup, counters, reports, activity, visitors, topic, access_lines, streams)
    found: dict[str, Job] = {}
    for module in modules:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found
