"""Predicates and conditional expressions shared by several operators."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(column_names: Iterable[str]) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in column_names))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over a group's rows that match ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, value).otherwise(0))


def arrival_lag_days(received_at_col: str = "received_at") -> Column:
    """Return the number of calendar days between the completion date and message arrival."""
    return F.datediff(F.col(received_at_col).cast("date"), "completion_date")


def message_rejection_reason(required_cols: Iterable[str], max_lag_days: int) -> Column:
    """Return a feed message's rejection reason (``incomplete``, ``future_dated`` or ``late``), or null if valid.

    Each message is validated against its own arrival time, so the result is independent of batch boundaries.
    """
    return (
        F.when(~all_not_null(required_cols), "incomplete")
        .when(arrival_lag_days() < 0, "future_dated")
        .when(arrival_lag_days() > max_lag_days, "late")
    )
