"""Entry point discovery: finds public functions whose required parameters are ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = ("tillroll.jobs", "tillroll.plans", "tillroll.streaming")


def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs and reports keyed by name, in module order."""
    registry = {}
    for package in map(importlib.import_module, PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                is_defined_in_module = (
                    inspect.isfunction(member) and member.__module__ == module_info.name
                )
                if (
                    is_defined_in_module
                    and not name.startswith("_")
                    and _is_entry_point(member)
                ):
                    if registry.setdefault(name, member) is not member:
                        raise ValueError(
                            f"{module_info.name} and {registry[name].__module__} both define {name}"
                        )
    return registry


def _is_entry_point(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]
