"""Control where expensive columns are evaluated in a query plan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, *columns: Column) -> DataFrame:
    """Add named columns behind a predicate pushdown barrier, so they are evaluated once per row.

    Spark pushes filters below projections and aggregations by inlining their expressions at
    every reference, which could split the same log line a dozen times. Filters on a generator's
    output cannot be pushed below it, so the columns are produced by a single-row generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))
