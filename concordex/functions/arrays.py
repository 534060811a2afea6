"""Helpers for column expressions on large arrays and strings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, explode, lit, transform


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass the result to ``func``.

    An expression inside an array lambda is re-evaluated for every element, and the optimiser may also inline a
    named column there. Either would make processing time quadratic in the text length.
    """
    return transform(array(expr), lambda value: func(value))[0]


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``expr`` so that it is computed once per row, regardless of downstream operations.

    Predicate pushdown copies a projected expression into the filter. A filter on a generator's output cannot be
    pushed down, so the expression is wrapped in a generator that emits exactly one row.
    """
    return explode(array(expr))


def total(values: Column) -> Column:
    """Return the sum of an integer array as a BIGINT."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
