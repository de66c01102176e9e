"""Helpers for building SQL literals and converting SQL expressions to named columns."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in `select` or `agg`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def string(value: str) -> str:
    """Build a string literal. Braces are also escaped to prevent Spark's ${name} variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def double(value: float) -> str:
    """Build a double literal without losing precision."""
    return f"double('{float(value)!r}')"


def array(items: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(items)})"


def struct(**fields: str) -> str:
    """Build a struct with one field per keyword argument."""
    return f"named_struct({', '.join(f'{string(name)}, {value}' for name, value in fields.items())})"
