"""Discover named queries: public functions that take a session and a path and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from lanetally import models, plans, quality, reports, sources

_QUERY_REQUIRED_PARAMS = (["spark", "landing_dir"], ["spark", "data_dir"])


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries, by name, that require only ``spark`` and ``landing_dir`` or ``data_dir``."""
    queries = {}
    for package in (plans, sources, reports, quality, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_query(
                    name, function
                ):
                    queries[name] = function
    return queries


def _is_query(name: str, function: Callable) -> bool:
    signature = inspect.signature(function)
    if name.startswith("_") or signature.return_annotation is not DataFrame:
        return False
    required_params = [
        p.name for p in signature.parameters.values() if p.default is p.empty
    ]
    return required_params in _QUERY_REQUIRED_PARAMS
