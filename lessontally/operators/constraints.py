"""Check source database constraints on copies of the tables, where they are not enforced."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessontally.schemas import (
    COMPLETIONS_SCHEMA,
    LEARNERS_SCHEMA,
    MAX_NAME_LENGTH,
    MAX_STATUS_LENGTH,
)


@dataclass(frozen=True)
class Constraints:
    """A table's not-null, uniqueness and maximum length (in code points) constraints."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)


LEARNER_CONSTRAINTS = Constraints(
    not_null=LEARNERS_SCHEMA.names,
    unique=["user_id"],
    max_length={"user_name": MAX_NAME_LENGTH, "active_status": MAX_STATUS_LENGTH},
)
COMPLETION_CONSTRAINTS = Constraints(
    not_null=COMPLETIONS_SCHEMA.names, unique=["completion_id"]
)


def count_violations(
    df: DataFrame, table_name: str, constraints: Constraints
) -> DataFrame:
    """Count violations per column and rule in a single scan of ``df``, including rules with none.

    A value that occurs n times counts as n - 1 uniqueness violations.
    """
    checks = [
        *(
            _violation_struct(name, "not_null", F.count_if(F.isnull(name)))
            for name in constraints.not_null
        ),
        *(
            _violation_struct(name, "unique", F.count(name) - F.count_distinct(name))
            for name in constraints.unique
        ),
        *(
            _violation_struct(name, "max_length", F.count_if(F.length(name) > limit))
            for name, limit in constraints.max_length.items()
        ),
    ]
    totals = df.agg(
        F.array(*checks).alias("findings"), F.count("*").alias("rows_checked")
    )
    return totals.select(
        F.lit(table_name).alias("table_name"), F.inline("findings"), "rows_checked"
    )


def _violation_struct(column_name: str, rule: str, violations: Column) -> Column:
    return F.struct(
        F.lit(column_name).alias("column_name"),
        F.lit(rule).alias("rule"),
        violations.alias("violations"),
    )
