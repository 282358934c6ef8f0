"""Registry of batch jobs by name, for the command line and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.evaluation import jobs as evaluation
from riskloom.plans.ingest import jobs as ingest
from riskloom.plans.preparation import jobs as preparation
from riskloom.plans.quality import jobs as quality
from riskloom.plans.reports import jobs as reports
from riskloom.plans.scoring import jobs as scoring
from riskloom.plans.training import jobs as training
from riskloom.sources.sinks import write_table

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (ingest, quality, preparation, training, scoring, evaluation, reports)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_job_description(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def run_job(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a job, write its output under ``output_dir`` and return its result.

    If the job does not write its own output, its result is saved as the Parquet table ``<name>``.
    """
    job = JOBS[name]
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, output_dir=output_dir)
    return write_table(job(spark, data_dir), f"{output_dir}/{name}")
