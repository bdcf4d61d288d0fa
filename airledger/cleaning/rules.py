"""Validation rules, defined once and used both to filter a table and to report its rejected rows.

A rule set maps each rejection reason to a condition that valid rows must satisfy. A condition
that evaluates to null counts as a failure.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, Column]


def passes_all_rules(rules: Rules) -> Column:
    """Return a predicate matching the rows that satisfy every rule."""
    return reduce(and_, rules.values())


def violates(condition: Column) -> Column:
    """Return whether a condition is false or null. The result is never null."""
    return ~condition.eqNullSafe(True)


def get_rejected_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the invalid rows, with the first failed rule as ``reason``."""
    failure_reasons = [
        F.when(violates(condition), reason) for reason, condition in rules.items()
    ]
    return df.withColumn("reason", F.coalesce(*failure_reasons)).filter(
        F.isnotnull("reason")
    )
