"""Exact item-to-item nearest neighbours based on audience overlap.

Counting co-occurrences is quadratic in a user's item count: cheap for a learner, but prohibitive
for a shared account or a crawler. The users with the most items (hubs) are therefore never expanded
into pairs. Each hub is one bit in a per-item bitmask, and their contribution to an overlap is the
number of bits set in both masks. All users are counted, and the number of hubs does not affect
the result.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessontrail.operators.columns import with_pushdown_barrier
from lessontrail.operators.ranking import top_n_per_group
from lessontrail.session import get_shuffle_partitions
from lessontrail.sources.scratch import materialize

# A single shared user may be a coincidence, so a pair needs at least two to be ranked.
MIN_SHARED_USERS = 2

# A bitmask is an array of 64-bit words with the sign bit unused.
_WORD_BITS = 63
_PARTNER_ALIASES = ("item AS partner", "users AS partner_users", "mask AS partner_mask")


def top_jaccard_partners(
    interactions: DataFrame,
    top_n: int,
    max_hubs: int = 16 * _WORD_BITS,
    slice_items: int = 256,
    tile_items: int = 512,
) -> DataFrame:
    """Find each item's top partners by Jaccard similarity, from distinct (item, user) rows.

    Returns ``item``, ``place``, ``partner``, ``shared`` and ``similarity``; ties go to the
    smaller partner. The ``max_hubs`` users with the most items are the hubs. Other users' items
    are paired in slices of ``slice_items``, and the pairs are aggregated map-side.
    """
    interactions = materialize(interactions)
    users = materialize(interactions.groupBy("user").agg(F.count("*").alias("items")))
    hub_order = [F.desc("items"), "user"]
    # The limit bounds both the window and the broadcast.
    hub_index = F.row_number().over(Window.orderBy(*hub_order)) - 1
    hubs = (
        users.orderBy(hub_order).limit(max_hubs).select("user", hub_index.alias("hub"))
    )
    hubs = F.broadcast(hubs)
    words = range(max(math.ceil(max_hubs / _WORD_BITS), 1))
    items = materialize(
        _compute_sizes_and_masks(interactions.join(hubs, "user", "left"), words)
    )
    hub_overlap = " + ".join(
        f"bit_count(mask[{word}] & partner_mask[{word}])" for word in words
    )

    def score(pairs: DataFrame) -> DataFrame:
        return (
            with_pushdown_barrier(pairs, F.expr(f"met + {hub_overlap}").alias("shared"))
            .filter(F.col("shared") >= MIN_SHARED_USERS)
            .withColumn(
                "similarity", F.expr("shared / (users + partner_users - shared)")
            )
        )

    def take_top_n(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select("item", "partner", "shared", "similarity")
        return top_n_per_group(
            pairs, ["item"], [F.desc("similarity"), "partner"], top_n
        )

    non_hubs = interactions.join(hubs, "user", "left_anti").join(
        users.filter("items > 1"), "user"
    )
    cooccurrences = _count_cooccurrences(non_hubs, slice_items).join(items, "item")
    non_hub_pairs = score(
        cooccurrences.join(items.selectExpr(*_PARTNER_ALIASES), "partner")
    )
    symmetrize = "stack(2, item, partner, partner, item) AS (item, partner)"
    non_hub_pairs = materialize(
        take_top_n(non_hub_pairs.selectExpr(symmetrize, "shared", "similarity"))
    )

    thresholds = non_hub_pairs.filter(F.col("place") == top_n).selectExpr(
        "item", "similarity AS bar"
    )
    item_stats = items.join(thresholds, "item", "left").fillna({"bar": 0.0})
    hub_pairs = take_top_n(
        score(_find_hub_candidate_pairs(item_stats, top_n, tile_items)).filter(
            "similarity >= bar"
        )
    )
    # Deduplicate with max: for a pair in both sets, non_hub_pairs has the complete count.
    max_aggs = [F.max(name).alias(name) for name in ("shared", "similarity")]
    ranked = take_top_n(
        non_hub_pairs.union(hub_pairs)
        .repartition("item")
        .groupBy("item", "partner")
        .agg(*max_aggs)
    )
    return ranked.select("item", "place", "partner", "shared", "similarity")


def _compute_sizes_and_masks(interactions: DataFrame, words: range) -> DataFrame:
    """Compute each item's user count (``users``), hub count (``hubs``) and hub ``mask``."""
    word_index = F.expr(f"hub DIV {_WORD_BITS}")
    bit = F.expr(f"shiftleft(1L, hub % {_WORD_BITS})")
    mask = F.array(
        *[F.bit_or(F.when(word_index == word, bit).otherwise(0)) for word in words]
    )
    return interactions.groupBy("item").agg(
        F.count("*").alias("users"), F.count("hub").alias("hubs"), mask.alias("mask")
    )


def _count_cooccurrences(interactions: DataFrame, slice_items: int) -> DataFrame:
    """Count in ``met`` the users shared by each pair with ``item < partner``."""
    num_slices = F.ceil(F.col("items") / slice_items)
    left = interactions.select("user", _item_bucket(num_slices).alias("slice"), "item")
    right = interactions.select(
        "user", _explode_buckets(num_slices).alias("slice"), F.expr("item AS partner")
    )
    return (
        _repartition_for_compute(left, "user", "slice")
        .join(right.hint("merge"), ["user", "slice"])
        .filter("item < partner")
        .groupBy("item", "partner")
        .agg(F.count("*").alias("met"))
    )


def _find_hub_candidate_pairs(
    items: DataFrame, top_n: int, tile_items: int
) -> DataFrame:
    """Find the pairs that could rank in the top N on hub overlap alone.

    Shared non-hub users can only increase similarity, so such a partner must also rank in the top
    N when only hub overlap is counted. Among items with the same mask, only the ``top_n + 1`` with
    the fewest users are candidates; the extra one is needed because self-pairs are excluded. A
    task buffers one tile of candidates at a time and streams the items against it.

    A partner must reach the item's threshold, ``bar``: the similarity of its current Nth partner.
    Similarity is bounded by the smaller audience size divided by the larger, and by the item's hub
    count divided by either size. Each item therefore joins only the tiles within a range of
    audience sizes, and an item with a large enough audience is pruned entirely.
    """
    eligible = items.filter(F.col("hubs") >= MIN_SHARED_USERS)
    candidates = top_n_per_group(eligible, ["mask"], ["users", "item"], top_n + 1)
    candidates = materialize(
        candidates.withColumn("size_class", _size_bucket(F.col("users")))
    )
    class_counts = {-1: 0, **dict(candidates.groupBy("size_class").count().collect())}
    # Floating-point error must not exclude a partner that exactly meets the threshold.
    threshold = F.col("bar") * (1 - 1e-9)
    min_class = _size_bucket(F.greatest(F.col("users") * threshold, F.lit(1)))
    max_class = F.coalesce(
        _size_bucket(F.try_divide("hubs", threshold)), F.lit(max(class_counts))
    )
    classes = F.filter(
        F.lit(list(class_counts)), lambda size: size.between(min_class, max_class)
    )
    tile_counts = [count // tile_items + 1 for count in class_counts.values()]
    num_tiles = F.map_from_arrays(F.lit(list(class_counts)), F.lit(tile_counts))[
        F.col("size_class")
    ]
    probe_items = (
        eligible.filter(F.col("hubs") >= F.col("users") * threshold)
        .withColumn("size_class", F.explode(classes))
        .withColumn("tile", _explode_buckets(num_tiles))
    )
    join_keys = ["size_class", "tile"]
    partners = candidates.withColumn("tile", _item_bucket(num_tiles)).selectExpr(
        *join_keys, *_PARTNER_ALIASES
    )
    return (
        _repartition_for_compute(probe_items, *join_keys)
        .join(partners.hint("merge"), join_keys)
        .filter("item != partner")
        .withColumn("met", F.lit(0).cast("long"))
    )


def _repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Explicitly repartition small but compute-heavy data, whose cost Spark cannot estimate."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def _size_bucket(user_count: Column) -> Column:
    return F.log2(user_count).cast("int")


def _item_bucket(num_buckets: Column) -> Column:
    return F.pmod(F.hash("item"), num_buckets)


def _explode_buckets(num_buckets: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_buckets - 1))
