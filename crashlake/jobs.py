"""Job discovery.

A job is a public function ``(spark, data_dir, **options) -> DataFrame`` in one of the packages below. Any
such function is automatically available on the command line.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "plans",
    "dashboard",
    "corrections",
    "quality",
    "analysis",
    "models",
    "streaming",
    "steps",
)


def discover_package_jobs(package_name: str) -> dict[str, Job]:
    """Return the jobs defined in a package, keyed by name."""
    package = importlib.import_module(f"crashlake.{package_name}")
    jobs = {}
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        )
        jobs |= {
            name: job
            for name, job in functions
            if job.__module__ == module_info.name and is_job(job)
        }
    return jobs


def discover_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job
        for package_name in JOB_PACKAGES
        for name, job in discover_package_jobs(package_name).items()
    }


def get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters after ``spark`` and ``data_dir``, with type annotations resolved."""
    return list(inspect.signature(job, eval_str=True).parameters.values())[2:]


def is_job(function: Job) -> bool:
    """Return whether a function is public and matches the job signature."""
    signature = inspect.signature(function, eval_str=True)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
        and all(
            option.default is not option.empty for option in get_job_options(function)
        )
    )
