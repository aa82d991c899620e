"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame


def jobs_of(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions whose first two parameters are ``(spark, source)``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(parameters(function))[:2] == ["spark", "source"]
    }


def parameters(job: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    """Return a job's parameters keyed by name, in signature order."""
    return dict(inspect.signature(job).parameters)
