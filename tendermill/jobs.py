"""Job registry: every public function in the `queries` modules, plus the main pipeline steps.

A job takes a SparkSession and paths, and returns a DataFrame.
"""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tendermill.analyses import queries as analyses
from tendermill.estimates import queries as estimates
from tendermill.plans import queries as plans
from tendermill.plans import steps
from tendermill.quality import queries as quality
from tendermill.streaming import queries as streaming

Job = Callable[..., DataFrame]


def takes_data_folder(job: Job) -> bool:
    """Return whether a job requires only a session and a data directory."""
    return list(inspect.signature(job).parameters)[1] == "data_dir"


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS: dict[str, Job] = {
    name: job
    for module in (steps, plans, analyses, quality, streaming, estimates)
    for name, job in discover_jobs(module).items()
}
