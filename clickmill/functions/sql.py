"""Helpers for safely quoting SQL identifiers and literals.

Logs are wide, and building a 40-column projection from SQL strings is about 20 times faster than
chaining ``Column`` calls, each of which requires a JVM round trip.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_NEEDS_NO_ESCAPE = re.compile(r"[^'\\$\x00-\x1f]*")


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> str:
    """Quote column names and join them with commas."""
    return ", ".join(map(quote, names))


def literal(value: object) -> str:
    """Render a Python scalar or list as a SQL literal, safely encoding special characters."""
    if value is None:
        return "NULL"
    if isinstance(value, (bool, int)):
        return f"({value})" if value < 0 else str(value)
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, str):
        if _NEEDS_NO_ESCAPE.fullmatch(value):
            return f"'{value}'"
        return f"string(X'{value.encode().hex()}')"
    if isinstance(value, (list, tuple)):
        return array_of(map(literal, value))
    raise TypeError(f"no SQL constant for {type(value).__name__}")


def array_of(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def named_expressions(
    exprs: Mapping[str, str] | None = None, /, **kwargs: str
) -> list[Column]:
    """Build aliased columns from SQL expressions for use in ``select`` and ``agg``."""
    return [
        expr(f"{sql} AS {quote(name)}")
        for name, sql in {**(exprs or {}), **kwargs}.items()
    ]


def with_expressions(
    df: DataFrame, exprs: Mapping[str, str] | None = None, /, **kwargs: str
) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    return df.withColumns(
        {name: expr(sql) for name, sql in {**(exprs or {}), **kwargs}.items()}
    )
