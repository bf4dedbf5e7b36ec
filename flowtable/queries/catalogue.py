"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowtable.queries import (
    files,
    flowers,
    graph,
    lists,
    movies,
    numbers,
    pairs,
    payments,
    people,
    profiles,
    stream_batches,
    stream_event_time,
    stream_state,
    texts,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    words,
    pairs,
    lists,
    numbers,
    payments,
    movies,
    files,
    profiles,
    people,
    graph,
    texts,
    flowers,
    stream_batches,
    stream_state,
    stream_event_time,
)


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_description(query: Query) -> str:
    """Return the summary line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
