"""Every batch job by name: ``run_<name>`` functions of the plan modules."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from parcelcast.plans import final_model, inspection, model_selection, preparation, raw_files, sparse

_MODULES = [preparation, inspection, raw_files, final_model, model_selection, sparse]


def batch_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name -> function taking (spark, tables_dir) and returning the job's result."""
    jobs = {}
    for module in _MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                jobs[attr[len("run_"):]] = getattr(module, attr)
    return dict(sorted(jobs.items()))


def describe(name: str) -> str:
    """First line of a job's docstring, or its module's when it has none."""
    fn = batch_jobs()[name]
    doc = fn.__doc__ or fn.__module__
    return doc.strip().splitlines()[0]
