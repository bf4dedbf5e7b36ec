"""Small helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Coerce a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def typed_lit(value: Any, data_type: str) -> Column:
    """Create a typed literal from a JSON-compatible value. Unlike ``lit``, a list of any length needs only one call."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a per-element lambda."""
    return F.get(F.transform(F.array(value), body), 0)


def match(
    value: ColumnOrName, branches: Mapping[Any, Iterable[Any]], default: Any = None
) -> Column:
    """Return the first key in ``branches`` whose candidates include ``value``, otherwise ``default``.

    ``match("answer", {True: ["y", "Y"], False: ["n", "N"]})``
    """
    conditions = {
        result: as_column(value).isin(*candidates)
        for result, candidates in branches.items()
    }
    return case_when(conditions, default)


def case_when(conditions: Mapping[Any, Column], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the first key whose condition is true, otherwise ``default``."""
    case_expr = F.when(F.lit(False), default)
    for result, condition in conditions.items():
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)
