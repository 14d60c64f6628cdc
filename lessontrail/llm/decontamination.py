"""Detect benchmark contamination in documents, even when parts of an item are reordered.

A *seed* is an n-gram of ``min_match`` tokens. Every tile consists of shared seeds, so one corpus
scan reduces each document to an *excerpt*: the tokens covered by seeds that pass a bounded-size
Bloom filter of the benchmark's seeds. Documents and items are then joined on seed, and only pairs
with enough shared seeds are tiled. Document text is never shuffled for matching, and the benchmark
can be any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessontrail.llm.corpus import doc_id, document_key, text_or_empty, row_struct
from lessontrail.llm.joins import salted_join
from lessontrail.llm.tasks import map_rows
from lessontrail.llm.tiling import find_greedy_tiles, hash_tokens, hash_windows
from lessontrail.sources.scratch import materialize

# The Bloom filter has up to 2 ** 22 words (32 MiB). Each seed sets three bits in one word. The
# shifts extract the word index and bit positions from the seed's hash.
_FILTER_WORD_BITS = 22
_WORD_SHIFT = 42
_BIT_SHIFTS = (24, 30, 36)

_DOCUMENT_SCHEMA = "doc_id long, document struct<id: long, text_hash: long>"
_MATCH_SCHEMA = (
    f"{_DOCUMENT_SCHEMA}, item_id long, item_tokens long, covered_tokens long, longest_tile long, "
    "reordered boolean, tiles array<struct<item_start: long, doc_start: long, length: long>>"
)


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for flagging a document as contaminated by a benchmark item.

    A document matches if tiles of at least ``min_match`` tokens cover ``min_coverage`` of the item,
    or if one tile has at least ``long_match`` tokens, which catches partial quotes of long items.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    long_match: int = 13

    def __post_init__(self) -> None:
        if not (1 <= self.min_match <= self.long_match and 0 < self.min_coverage <= 1):
            raise ValueError(
                "need 1 <= min_match <= long_match and 0 < min_coverage <= 1"
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return matching pairs of documents (``doc_id``, ``text``) and items (``item_id``, ``text``).

    Each row has ``item_tokens``, ``covered_tokens``, the ``coverage`` ratio, ``longest_tile``, a
    ``reordered`` flag, and ``tiles`` with token positions. Matching ignores case and punctuation.
    Null texts and texts shorter than a seed never match. Rows are deduplicated by id and text,
    null ids are preserved, and other columns are ignored.
    """
    return _match_benchmark_items(documents, benchmark, rules).drop("document")


def remove_contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    contaminated_keys = materialize(
        _match_benchmark_items(documents, benchmark, rules)
        .select("document")
        .distinct()
    )
    keyed_documents = documents.select(document_key(), row_struct())
    return keyed_documents.join(contaminated_keys, "document", "left_anti").select(
        "row.*"
    )


def _match_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    item_rows = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty()
    ).distinct()
    items = materialize(
        map_rows(
            item_rows.select(F.xxhash64("item_id", "text"), "item_id", "text"),
            partial(_tokenize_items, rules.min_match),
            "item long, item_id long, pattern array<long>, seeds array<long>",
        )
    )
    seed_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items)
    )
    excerpts = materialize(
        map_rows(
            documents.select(doc_id(), document_key(), text_or_empty()),
            partial(_extract_excerpts, seed_filter, rules.min_match),
            f"{_DOCUMENT_SCHEMA}, seeds array<long>, tokens array<long>, positions array<long>",
        ).distinct()
    )
    document_seeds = excerpts.select("document", F.explode("seeds").alias("seed"))
    candidates = materialize(
        salted_join(document_seeds, _build_seed_index(items, rules), "seed", "document")
        .groupBy("document", "item", "needed")
        .count()
        .filter("count >= needed")
        .select("document", "item")
    )
    pairs = (
        salted_join(candidates, items.drop("seeds"), "item", "document")
        .join(excerpts, "document")
        .select("doc_id", "document", "item_id", "pattern", "tokens", "positions")
    )
    return (
        map_rows(pairs, partial(_tile_pairs, rules.min_match), _MATCH_SCHEMA)
        .withColumn("coverage", F.col("covered_tokens") / F.col("item_tokens"))
        .filter(
            (F.col("coverage") >= rules.min_coverage)
            | (F.col("longest_tile") >= rules.long_match)
        )
    )


def _build_seed_index(items: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Build an inverted index from ``seed`` to ``item``, with the seed count ``needed`` to match.

    An item that requires ``n`` seeds is still found if ``n - 1`` are pruned. The seeds shared by
    the most items are pruned, so common phrases do not inflate the number of candidate pairs.
    """
    coverage_seeds = F.ceil(
        F.floor(F.size("pattern") * rules.min_coverage) / rules.min_match
    )
    min_seeds = F.least(coverage_seeds, F.lit(rules.long_match - rules.min_match + 1))
    seeds = items.select(
        "item", min_seeds.alias("needed"), F.explode("seeds").alias("seed")
    )
    shared_seeds = materialize(seeds.groupBy("seed").count().filter("count > 1"))
    item_window = Window.partitionBy("item")
    rank = F.row_number().over(item_window.orderBy(F.desc("count"), "seed"))
    return (
        seeds.join(shared_seeds, "seed", "left")
        .withColumn("left_out", F.col("count").isNotNull() & (rank < F.col("needed")))
        .withColumn(
            "needed", F.col("needed") - F.count_if("left_out").over(item_window)
        )
        .filter("NOT left_out")
        .select("seed", "item", "needed")
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of all seeds. Saturation costs time but never loses a match."""
    seeds = items.select(F.explode("seeds").alias("seed"))
    words = np.zeros(
        1 << min(seeds.count().bit_length() + 2, _FILTER_WORD_BITS), np.int64
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    word_index = (
        F.shiftright("seed", _WORD_SHIFT).bitwiseAND(len(words) - 1).alias("word")
    )
    word_masks = (
        seeds.groupBy(word_index)
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return words


def _probe_bloom_filter(words: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that pass the Bloom filter."""
    probed_words = words[(seeds >> _WORD_SHIFT) & (len(words) - 1)]
    hits = 1
    for shift in _BIT_SHIFTS:
        hits = hits & (probed_words >> ((seeds >> shift) & 63))
    return np.flatnonzero(hits)


def _tokenize_items(min_match: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    for item_key, item_id, text in rows:
        tokens = hash_tokens(text)
        yield item_key, item_id, tokens, hash_windows(tokens, min_match)


def _extract_excerpts(
    seed_filter: Broadcast, min_match: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    words = seed_filter.value
    for document_id, doc_key, text in rows:
        tokens = hash_tokens(text)
        seeds = hash_windows(tokens, min_match)
        starts = _probe_bloom_filter(words, seeds)
        if len(starts):
            positions = np.unique(starts[:, None] + np.arange(min_match))
            yield document_id, doc_key, np.unique(seeds[starts]), tokens[
                positions
            ], positions


def _tile_pairs(min_match: int, pairs: Iterator[tuple]) -> Iterator[tuple]:
    for document_id, doc_key, item_id, pattern, tokens, positions in pairs:
        # Insert a non-matching sentinel token at each gap in the excerpt.
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        text, doc_positions = (
            np.insert(tokens, gaps, 0),
            np.insert(positions, gaps, -1).tolist(),
        )
        tiles = find_greedy_tiles(pattern, text, min_match)
        lengths = [tile.length for tile in tiles]
        yield (
            document_id,
            doc_key,
            item_id,
            len(pattern),
            sum(lengths),
            max(lengths, default=0),
            any(a.text_start > b.text_start for a, b in pairwise(tiles)),
            [
                (tile.pattern_start, doc_positions[tile.text_start], tile.length)
                for tile in tiles
            ],
        )
