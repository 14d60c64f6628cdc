"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

Covering LSH (Pagh, 2016) has no false negatives: its bit masks are built so that any two
fingerprints within the Hamming radius agree on all bits of at least one mask. Fingerprints are
deduplicated before the search, oversized buckets are split again on their unmasked bits, and
each bucket emits only the edges of a spanning forest rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lessontrail.llm.corpus import doc_id, document_key, text_or_empty, row_struct
from lessontrail.llm.joins import salted_join
from lessontrail.llm.tasks import map_rows
from lessontrail.operators.graph import connected_components
from lessontrail.session import get_shuffle_partitions
from lessontrail.sources.scratch import materialize

_FINGERPRINT_BITS = 64
_ALL_BITS = -1
_SEED = 42
_VOTE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer.

    The text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the
    XXH64 of more than half of all shingles, including duplicates. Text with fewer than
    ``shingle_words`` words forms a single shingle, and text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    votes = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "little", signed=True
    )


@cache
def covering_masks(open_bits: int, radius: int) -> tuple[int, ...]:
    """Build masks over ``open_bits`` such that for any ``radius`` bits, one mask excludes them all.

    Each bit is assigned a non-zero binary vector of length ``radius + 1``. Each such vector ``v``
    defines a mask: the bits whose own vector has an odd dot product with ``v``. The vectors of
    ``radius`` bits cannot span that space, so some ``v`` is orthogonal to all of them.
    """
    # The unit vectors come first, so that no mask is empty once there are ``radius + 1`` bits.
    vectors = sorted(range(1, 1 << (radius + 1)), key=int.bit_count)
    positions = [pos for pos in range(_FINGERPRINT_BITS) if open_bits >> pos & 1]
    bit_values = [
        -(1 << pos) if pos == _FINGERPRINT_BITS - 1 else 1 << pos for pos in positions
    ]
    return tuple(
        sum(
            value
            for index, value in enumerate(bit_values)
            if (vectors[index % len(vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    bucket_size: int = 1024,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming ``radius``.

    Each input row (``doc_id``, ``text``) produces one row with ``doc_id``, ``fingerprint``,
    ``component_id`` (the smallest id in the group) and ``component_size`` (its row count). Other
    columns are ignored. Null and empty texts have fingerprint zero and are matched like any other.
    Rows with a null id still connect other rows, and a group with only null ids has a null
    ``component_id``. ``bucket_size`` limits how many fingerprints a task compares at once and does
    not affect the result.
    """
    members, groups = _cluster_documents(documents, shingle_words, radius, bucket_size)
    labelled = salted_join(members, groups.drop("keeper"), "component", "document")
    return labelled.select("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    bucket_size: int = 1024,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``group_near_duplicates``.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by text hash,
    then by row content.
    """
    _, groups = _cluster_documents(documents, shingle_words, radius, bucket_size)
    canonical_keys = materialize(groups.select("keeper.*"))
    matched = documents.select(document_key(), row_struct()).join(
        canonical_keys, "document"
    )
    unique_rows = matched.filter("NOT is_repeated").select("row")
    if canonical_keys.filter("is_repeated").isEmpty():
        return unique_rows.select("row.*")
    min_row = F.min_by("row", F.to_json("row")).alias("row")
    deduplicated = (
        matched.filter("is_repeated").groupBy("document").agg(min_row).select("row")
    )
    return unique_rows.unionByName(deduplicated).select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return edges (``src``, ``dst``) between distinct ``fingerprint`` values.

    The edges produce the same connected components as all pairs within ``radius`` would.
    Each pass masks about half of an oversized bucket's unmasked bits, and a bucket with ``n``
    unmasked bits holds at most ``2 ** n`` values, so all buckets fit after a few passes.
    """
    if bucket_size < 2 << radius:
        raise ValueError("bucket_size must be at least 2 ** (radius + 1)")
    edge_dfs = []
    # Repartition before exploding: the table is narrow, so its file splits are too coarse.
    entries = fingerprints.repartition(
        get_shuffle_partitions(fingerprints), "fingerprint"
    ).select(
        "fingerprint",
        F.explode(F.lit(list(covering_masks(_ALL_BITS, radius)))).alias("mask"),
    )
    while True:
        bucket = F.struct(
            "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits")
        )
        entries = entries.select("fingerprint", bucket.alias("bucket"))
        sizes = entries.groupBy("bucket").count()
        oversized = materialize(
            sizes.filter(F.col("count") > bucket_size).select("bucket")
        )
        buckets = (
            entries.join(oversized, "bucket", "left_anti")
            .groupBy("bucket")
            .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
            .filter("size(members) > 1")
            .select("members")
        )
        edge_dfs.append(
            map_rows(
                buckets, partial(_find_spanning_edges, radius), "src long, dst long"
            )
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs)
        remaining = entries.join(oversized, "bucket").select(
            "fingerprint", "bucket.mask"
        )
        refined = map_rows(
            remaining,
            partial(_refine_bucket_entries, radius),
            "fingerprint long, mask long",
        )
        entries = materialize(refined.distinct())


def _cluster_documents(
    documents: DataFrame, shingle_words: int, radius: int, bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``component``, and each component's id, size and canonical document key."""
    rows = documents.select(doc_id(), document_key(), text_or_empty().cast("binary"))
    schema = "doc_id long, document struct<id: long, text_hash: long>, fingerprint long"
    fingerprints = materialize(
        map_rows(rows, partial(_fingerprint_rows, shingle_words), schema)
    )

    distinct = materialize(fingerprints.select("fingerprint").distinct())
    labels = connected_components(
        find_near_duplicate_edges(distinct, radius, bucket_size)
    )
    labels = labels.withColumnRenamed("node", "fingerprint")
    members = materialize(
        salted_join(fingerprints, labels, "fingerprint", "document", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    candidate = F.struct("document", (F.col("count") > 1).alias("is_repeated"))
    groups = (
        members.groupBy("component", "document", "doc_id")
        .count()
        .groupBy("component")
        .agg(
            F.min("doc_id").alias("component_id"),
            F.sum("count").alias("component_size"),
            F.min(candidate).alias("keeper"),
        )
    )
    return members, groups


def _fingerprint_rows(shingle_words: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    for document_id, key, text in rows:
        yield document_id, key, fingerprint(text, shingle_words)


def _refine_bucket_entries(radius: int, entries: Iterator[tuple]) -> Iterator[tuple]:
    for value, mask in entries:
        for extra_mask in covering_masks(~mask, radius):
            yield value, mask | extra_mask


def _find_spanning_edges(radius: int, buckets: Iterator[tuple]) -> Iterator[tuple]:
    """Search each bucket breadth-first, yielding an edge from each root to every node it reaches."""
    for (members,) in buckets:
        unvisited = np.array(members, np.int64)
        while len(unvisited) > 1:
            root = int(unvisited[0])
            frontier = unvisited[:1]
            unvisited = unvisited[1:]
            while len(frontier) and len(unvisited):
                distances = np.bitwise_count(
                    (frontier[:, None] ^ unvisited).view(np.uint64)
                )
                is_neighbor = (distances <= radius).any(axis=0)
                frontier = unvisited[is_neighbor]
                unvisited = unvisited[~is_neighbor]
                yield from zip(repeat(root), frontier.tolist())
