"""Helpers that prevent repeated evaluation of an expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so it is evaluated once per row.

    The optimizer would otherwise inline the expression into every filter and join condition that references it.
    """
    return F.explode(F.array(expr))


def with_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value` in a single expression, evaluating `value` once however often `func` references it."""
    return F.get(F.transform(F.array(value), func), 0)
