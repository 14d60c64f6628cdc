"""Salted join for skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessontrail.sources.scratch import materialize

_NUM_SALTS = 1024


def salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` to ``df``, salting the join key with a hash of the ``salt_by`` column.

    Each ``lookup`` row is replicated only for the salts that occur with its key, so rare keys add
    no overhead. The salted lookup is materialized first, so Spark can broadcast it if it is small.
    ``df`` is read twice and should already be materialized.
    """
    salted = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALTS)))
    salted_lookup = materialize(
        salted.select(join_key, "salt").distinct().join(lookup, join_key)
    )
    return salted.join(salted_lookup, [join_key, "salt"], how).drop("salt")
