"""Conditional aggregates that return false or 0 instead of null when no row matches."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_match(condition: Column) -> Column:
    """Return whether any row in the group matches the condition."""
    return F.coalesce(F.bool_or(condition), F.lit(False))


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows in the group that match the condition."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(F.when(condition, amount).otherwise(0))
