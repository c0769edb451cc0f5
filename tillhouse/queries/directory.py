"""Registry for looking up built-in queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    audits,
    bronze,
    customers,
    dimensions,
    estimates,
    facts,
    gold,
    history,
    medallion,
    models,
    products,
    quality,
    sales,
    silver,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    bronze,
    silver,
    dimensions,
    facts,
    medallion,
    gold,
    streams,
    quality,
    audits,
    history,
    sales,
    customers,
    products,
    estimates,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL from the query's module, or None if it has no exact SQL equivalent."""
    constant_name = f"{query.__name__.upper().removesuffix('_SQL')}_SQL"
    return getattr(inspect.getmodule(query), constant_name, None)
