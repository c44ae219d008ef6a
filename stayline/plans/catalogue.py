"""Discovery of all named queries."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from stayline import plans


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each subpackage's ``queries`` module, keyed by name."""
    subpackages = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    )
    return {
        name: member
        for module in (
            import_module(f"{plans.__name__}.{subpackage}.queries")
            for subpackage in subpackages
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
