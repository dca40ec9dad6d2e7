"""Discovery of the built-in queries for lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from forumscope import queries


@dataclass(frozen=True)
class Query:
    """A built-in query and its equivalent DuckDB SQL, if any."""

    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        """The summary line of the query's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def stores_output(self) -> bool:
        """Whether the query takes an ``output`` directory."""
        return "output" in inspect.signature(self.run).parameters


def all_queries() -> dict[str, Query]:
    """Discover the public functions in this package that take ``(spark, data)``, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_api = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_public_api and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data",
            ]:
                queries_by_name[name] = Query(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return queries_by_name
