"""Every job by name, for the command line.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedline.plans import companies, files, ingest, stored, topic, upkeep

Job = Callable[[SparkSession, str], DataFrame]


def _public(module) -> dict[str, Job]:
    return {name: getattr(module, name) for name in module.JOB_NAMES}


JOBS: dict[str, Job] = {
    **_public(stored),
    **_public(topic),
    **_public(files),
    **_public(ingest),
    **_public(companies),
    **_public(upkeep),
}
