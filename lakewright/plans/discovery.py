"""Discover jobs: public functions whose only required parameters are ``spark`` and ``source``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = ("lakewright.plans", "lakewright.streaming")


def _is_job(member: object, module: ModuleType) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module.__name__
        or member.__name__.startswith("_")
    ):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "source",
    ]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the modules' public functions that require only ``(spark, source)``, by name in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(member, module)
    }


def discover_all_jobs() -> dict[str, Job]:
    """Return all jobs defined under ``JOB_PACKAGES``, keyed by name."""
    packages = map(importlib.import_module, JOB_PACKAGES)
    modules = (
        info
        for package in packages
        for info in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    )
    return discover_jobs(*(importlib.import_module(info.name) for info in modules))
