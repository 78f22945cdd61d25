"""Helpers for building conditional column expressions."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value for the first true condition."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def is_true(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return condition.eqNullSafe(True)
