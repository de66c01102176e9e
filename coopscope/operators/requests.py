"""Ad hoc queries on a serving table, specified as structured requests rather than SQL."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coopscope.frames import with_scalar_subqueries
from coopscope.functions.sql import named_columns
from coopscope.functions.text import like_to_regex
from coopscope.operators.ordering import slice_rows

OPERATORS: dict[str, Callable[[Column, Any], Column]] = {
    "=": operator.eq,
    "<>": operator.ne,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "like": lambda column, pattern: column.rlike(like_to_regex(pattern)),
    "not like": lambda column, pattern: ~column.rlike(like_to_regex(pattern)),
    "is null": lambda column, _: column.isNull(),
    "is not null": lambda column, _: column.isNotNull(),
}
DIRECTIONS = {"asc": F.asc, "desc": F.desc}


class Condition(NamedTuple):
    """A predicate on one column. Nulls match only 'is null'. Values are never interpolated into SQL."""

    column: str
    operator: str
    value: Any = None


@dataclass(frozen=True)
class Request:
    """A query: selected columns (all by default), ANDed conditions, (column, direction) sort keys, limit and offset."""

    select: Sequence[str] = ()
    where: Sequence[Condition | Sequence[Any]] = ()
    order_by: Sequence[tuple[str, str]] = ()
    limit: int | None = None
    offset: int = 0

    @property
    def conditions(self) -> list[Condition]:
        return [Condition(*condition) for condition in self.where]

    def check(self, columns: Sequence[str]) -> None:
        """Raise `ValueError` if the request is invalid for a table with these columns."""
        referenced_columns = [
            *self.select,
            *(condition.column for condition in self.conditions),
            *(name for name, _ in self.order_by),
        ]
        for kind, requested, allowed in (
            ("column", referenced_columns, columns),
            (
                "operator",
                [condition.operator for condition in self.conditions],
                OPERATORS,
            ),
            ("direction", [direction for _, direction in self.order_by], DIRECTIONS),
        ):
            if unknown := [name for name in requested if name not in allowed]:
                raise ValueError(
                    f"unknown {kind} {unknown[0]!r}; choose from {', '.join(allowed)}"
                )
        if self.offset < 0 or (self.limit is not None and self.limit < 0):
            raise ValueError("limit and offset must not be negative")


def apply_filters(table: DataFrame, request: Request) -> DataFrame:
    """Validate the request and return the rows that match all of its conditions."""
    request.check(table.columns)
    for condition in request.conditions:
        table = table.where(
            OPERATORS[condition.operator](F.col(condition.column), condition.value)
        )
    return table


def count_matches(table: DataFrame, request: Request) -> DataFrame:
    """Return a single row with the request's `match_count`, ignoring its offset and limit."""
    return apply_filters(table, request).agg(*named_columns(match_count="count(*)"))


def answer(table: DataFrame, request: Request) -> DataFrame:
    """Return (list_position, selected columns, match_count) for a request. The key (first column) breaks sort ties."""
    matches = apply_filters(table, request)
    key = table.columns[0]
    selected_columns = request.select or table.columns
    order = [
        *(DIRECTIONS[direction](name) for name, direction in request.order_by),
        key,
    ]
    required_columns = dict.fromkeys(
        [key, *selected_columns, *(name for name, _ in request.order_by)]
    )
    rows = slice_rows(
        matches.select(*required_columns), order, request.offset, request.limit
    )
    return with_scalar_subqueries(
        rows.select("list_position", *selected_columns), count_matches(table, request)
    )
