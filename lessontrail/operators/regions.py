"""Look up the province of an IPv4 address in a table of IP ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessontrail.functions.text import ipv4_number
from lessontrail.sources.scratch import materialize

# Chinese for "unknown", as used in the reports.
UNKNOWN_REGION = "未知"

_BLOCK_BITS = 16
_BLOCK_SIZE = 1 << _BLOCK_BITS
_MAX_IPV4_ADDRESS = (1 << 32) - 1
_NUM_SALTS = 32


def with_province(
    df: DataFrame, ip_ranges: DataFrame, max_broadcast_ranges: int = 1_000_000
) -> DataFrame:
    """Add ``ip_number``, ``range_lo`` and ``province`` for the ``ip`` of each row.

    Where ranges overlap, the one with the highest start address is used. The range join is
    rewritten as an equi-join on the address's /16 block, which is stateless and so also supports
    streaming. The lookup holds at most two entries per range plus one per block. It is broadcast
    for up to ``max_broadcast_ranges`` ranges; otherwise the join is salted to split skewed blocks.
    """
    blocks = _group_ranges_by_block(ip_ranges)
    if df.isStreaming:
        # Avoid recomputing the lookup for every micro-batch.
        blocks = materialize(blocks)
    keyed = df.withColumn("ip_number", ipv4_number(F.col("ip"))).withColumn(
        "block", F.shiftright("ip_number", _BLOCK_BITS)
    )
    if ip_ranges.count() <= max_broadcast_ranges:
        joined = keyed.join(F.broadcast(blocks), "block", "left")
    else:
        salted = keyed.withColumn(
            "salt", F.pmod(F.hash(*df.columns), F.lit(_NUM_SALTS))
        )
        replicas = blocks.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
        )
        joined = salted.join(replicas.hint("merge"), ["block", "salt"], "left")
    matches = F.filter(
        "ranges", lambda entry: F.col("ip_number").between(entry.low, entry.high)
    )
    return joined.withColumn("found", F.get(matches, 0)).select(
        *df.columns,
        "ip_number",
        F.col("found.ip_lo").alias("range_lo"),
        F.coalesce("found.region", F.lit(UNKNOWN_REGION)).alias("province"),
    )


def _group_ranges_by_block(ip_ranges: DataFrame) -> DataFrame:
    """Return one row per block with the ranges that overlap it, by descending start address.

    Ranges that cover the same part of a block are deduplicated to the one with the highest start
    address, so the block size bounds the length of the list.
    """
    first_ip = F.greatest("ip_lo", F.lit(0))
    last_ip = F.least("ip_hi", F.lit(_MAX_IPV4_ADDRESS))
    block_ids = F.sequence(
        F.shiftright(first_ip, _BLOCK_BITS), F.shiftright(last_ip, _BLOCK_BITS)
    )
    block_start = F.col("block") * _BLOCK_SIZE
    entry = F.struct("winner.ip_lo", "winner.region", "low", "high")
    return (
        ip_ranges.filter(first_ip <= last_ip)
        .withColumn("block", F.explode(block_ids))
        .groupBy(
            "block",
            F.greatest("ip_lo", block_start).alias("low"),
            F.least("ip_hi", block_start + (_BLOCK_SIZE - 1)).alias("high"),
        )
        .agg(F.max(F.struct("ip_lo", "region")).alias("winner"))
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(entry), asc=False).alias("ranges"))
    )
