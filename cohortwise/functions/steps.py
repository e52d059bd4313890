"""Funnel step predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def step_condition(spec, column: str = "event_type") -> Column:
    """A step test: a scalar matches by equality, a list or set by membership,
    and a Column is used as given (for example a test on event names)."""
    if isinstance(spec, Column):
        return spec
    if isinstance(spec, (list, tuple, set, frozenset)):
        return F.col(column).isin(list(spec))
    return F.col(column) == F.lit(spec)


def step_codes(spec) -> frozenset | None:
    """The event codes a step matches, or None when it is an arbitrary predicate."""
    if isinstance(spec, Column):
        return None
    if isinstance(spec, (list, tuple, set, frozenset)):
        return frozenset(spec)
    return frozenset([spec])
