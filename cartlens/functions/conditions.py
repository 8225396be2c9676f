"""Helpers for predicates and CASE WHEN expressions."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


def holds(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def present(*col_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return reduce(and_, [col(name).isNotNull() for name in col_names])


def first_match(rules: Sequence[tuple[Column, Column | str | None]]) -> Column:
    """Return the value of the first matching rule; null or ``.otherwise`` if none match."""
    case_expr = when(*rules[0])
    for condition, value in rules[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr
