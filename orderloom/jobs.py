"""Discovery of jobs that run on a directory of stored datasets."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom import plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return all public ``(spark, data_dir)`` functions by name, excluding ``read_*`` helpers."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs.update(inspect.getmembers(module, _is_job))
    return dict(sorted(jobs.items()))


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith(("_", "read_"))
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    )
