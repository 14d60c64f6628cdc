"""Top-N rows and exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessontrail.operators.sequences import range_bucket, with_running_sum


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per group in the given order, ranked from 1 in ``place``.

    Spark applies the limit on the map side too, so a large group shuffles only ``n`` rows
    per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def exact_percentiles(
    histogram: DataFrame,
    key: str,
    value: str,
    weight: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles per key, from one row per key and distinct integer value.

    ``percentiles`` maps each output column name to an integer percentage. No task holds or
    sorts all values of a key.
    """
    cumulative = with_running_sum(
        histogram, [key], [value], range_bucket(value), F.col(weight)
    )
    totals = histogram.groupBy(F.col(key).alias("total_key")).agg(
        F.sum(weight).alias("total")
    )
    aggs = [
        F.min(
            F.when(F.col("running") * 100 >= F.col("total") * percent, F.col(value))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        cumulative.join(totals, F.col(key).eqNullSafe(F.col("total_key")))
        .groupBy(key)
        .agg(*aggs)
    )
