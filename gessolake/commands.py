"""Discovery of jobs and queries: public functions that take ``(spark, dataset, ...)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = [
    "gessolake.jobs",
    "gessolake.plans",
    "gessolake.learning",
    "gessolake.streaming",
]


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the runnable functions keyed by name, in module order."""
    commands = {}
    for package in map(importlib.import_module, PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if _is_command(member) and member.__module__ == module_info.name:
                    commands[name] = member
    return commands


def _is_command(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "dataset"]
    )
