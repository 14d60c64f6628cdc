"""BPE merge rules: compute a sufficient lookahead and apply the merges to bytes."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa

ID_TYPE = np.dtype("<u4")
MAX_SHORT_WORD_BYTES = 48

_WIDTHS = (8, 12, 16, 24, MAX_SHORT_WORD_BYTES)
_WORD_BATCH_SIZE = 1 << 13
_POSITION_BITS = 6
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)

Merge = tuple[int, int, int]


def compute_lookahead(merges: Sequence[Merge], lengths: Sequence[int]) -> int:
    """Return the number of bytes that must follow a token so further input cannot change it.

    ``merges`` are (left, right, result) in rank order. New input can change a token only through a
    chain of merges of increasing rank, each of which consumes or releases the token to the left of
    the previous one (Berglund and van der Merwe, 2023). ``max_distance`` tracks how far from the
    end of the input such a chain can extend when it reaches a given token.
    """
    max_distance, consumed = defaultdict(int), set()
    for left, right, result in merges:
        if result in consumed:
            raise ValueError("a merge makes a token that an earlier merge consumes")
        consumed.update((left, right))
        max_distance[left] = max(
            max_distance[left], lengths[left] + max_distance[right]
        )
        max_distance[result] = max(max_distance[result], max_distance[left])
    return max(max_distance.values(), default=0)


def to_binary_array(
    offsets: np.ndarray, data: np.ndarray | bytes | pa.Buffer
) -> pa.BinaryArray:
    """Build an Arrow binary array from byte offsets into ``data``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_offsets(values: pa.BinaryArray) -> np.ndarray:
    """Return each value's start offset in the data buffer, followed by the final end offset."""
    return np.frombuffer(
        values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset
    )


class MergeList:
    """Applies BPE merges, lowest rank first, breaking ties by leftmost position.

    ``lengths`` gives each token's size in bytes. ``inner_ids`` and ``final_ids`` map each byte to
    its token id inside a word and at the end of a word, respectively.
    """

    def __init__(
        self,
        merges: list[Merge],
        lengths: list[int],
        inner_ids: list[int],
        final_ids: list[int],
    ):
        self.lengths = lengths
        self._inner_ids = inner_ids
        self._final_ids = final_ids
        self.lookahead = compute_lookahead(merges, lengths)
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._results = np.array([result for _, _, result in merges], np.int64)
        self._never = len(merges)

        # Also store the ranks in a linear-probing hash table to support vectorized lookups.
        self._slot_bits = len(merges).bit_length() + 2
        self._slot_pairs = np.full((1 << self._slot_bits) + len(merges), -1, np.int64)
        self._slot_ranks = np.full(len(self._slot_pairs), self._never, np.int32)
        pairs = np.array([left << 32 | right for left, right in self._ranks], np.int64)
        for pair, slot, rank in zip(pairs, self._home(pairs), self._ranks.values()):
            while self._slot_pairs[slot] >= 0:
                slot += 1
            self._slot_pairs[slot], self._slot_ranks[slot] = pair, rank

    def merge(self, data: bytes, ends_word: bool) -> list[int]:
        """Return the token ids for one segment of a word."""
        ids = list(map(self._inner_ids.__getitem__, data))
        if ends_word and ids:
            ids[-1] = self._final_ids[data[-1]]
        get_rank = self._ranks.get
        sentinel_rank = self._never
        ranks = list(map(get_rank, pairwise(ids), repeat(sentinel_rank)))
        while ranks and (min_rank := min(ranks)) < sentinel_rank:
            pos = ranks.index(min_rank)
            ids[pos] = merged_id = self._results.item(min_rank)
            del ids[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((ids[pos - 1], merged_id), sentinel_rank)
            if pos < len(ranks):
                ranks[pos] = get_rank((merged_id, ids[pos + 1]), sentinel_rank)
        return ids

    def merge_short_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return packed token ids for whole words of 1 to ``MAX_SHORT_WORD_BYTES`` bytes."""
        if not len(words):
            return words
        offsets = get_offsets(words)
        data = np.frombuffer(words.buffers()[2], np.uint8)
        size_buckets = np.searchsorted(_WIDTHS, np.diff(offsets))
        merged = []
        positions = np.empty(len(words), np.int64)
        count = 0
        for bucket, width in enumerate(_WIDTHS):
            indices = np.flatnonzero(size_buckets == bucket)
            positions[indices], count = np.arange(
                count, count + len(indices)
            ), count + len(indices)
            for batch_start in range(0, len(indices), _WORD_BATCH_SIZE):
                batch = indices[batch_start : batch_start + _WORD_BATCH_SIZE]
                merged.append(
                    self._merge_in_step(data, offsets[batch], offsets[batch + 1], width)
                )
        return pa.concat_arrays(merged).take(positions)

    def _merge_in_step(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
    ) -> pa.BinaryArray:
        """Encode a batch of words, applying each word's lowest-rank merge on every iteration.

        Each word is a column of a grid, padded with an empty cell at both ends. Its active cells
        form a doubly linked list.
        """
        n_words, empty_id = len(starts), len(self.lengths)
        rows = np.arange(width + 2)[:, None]
        byte_offsets = starts + rows - 1
        grid = np.array(self._inner_ids)[data.take(byte_offsets, mode="clip")]
        grid[(byte_offsets >= ends) | (rows == 0)] = empty_id
        grid[ends - starts, np.arange(n_words)] = np.array(self._final_ids)[
            data[ends - 1]
        ]
        ids, cells = grid.ravel(), np.arange(grid.size)
        next_cell = cells + n_words
        prev_cell = cells - n_words
        # Pack each pair's rank above its row index, so a column's minimum is its next merge.
        unmergeable = self._never << _POSITION_BITS
        ranks = np.full(grid.size, unmergeable, np.int32)

        def update_ranks(left: np.ndarray, right: np.ndarray) -> None:
            pair_ranks = self._ranks_of(ids[left] << 32 | ids[right])
            ranks[left] = pair_ranks << _POSITION_BITS | left // n_words

        pair_starts = np.flatnonzero(grid[2:] != empty_id) + n_words
        update_ranks(pair_starts, pair_starts + n_words)
        while True:
            min_ranks = ranks.reshape(grid.shape).min(axis=0)
            columns = np.flatnonzero(min_ranks < unmergeable)
            if not len(columns):
                break
            rank, row = np.divmod(min_ranks[columns], 1 << _POSITION_BITS)
            left = row * n_words + columns
            right = next_cell[left]
            successor = next_cell[right]
            ids[left], ids[right] = self._results[rank], empty_id
            next_cell[left], prev_cell[successor], ranks[right] = (
                successor,
                left,
                unmergeable,
            )
            update_ranks(
                np.concatenate([prev_cell[left], left]),
                np.concatenate([left, successor]),
            )
        is_active = grid != empty_id
        offsets = (
            np.concatenate([[0], np.cumsum(is_active.sum(axis=0))]) * ID_TYPE.itemsize
        )
        return to_binary_array(offsets, grid.T[is_active.T].astype(ID_TYPE))

    def _home(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs * _HASH_MULTIPLIER) >> (64 - self._slot_bits)) & (
            (1 << self._slot_bits) - 1
        )

    def _ranks_of(self, pairs: np.ndarray) -> np.ndarray:
        slots = self._home(pairs)
        stored_pairs = self._slot_pairs[slots]
        collisions = np.flatnonzero((stored_pairs != pairs) & (stored_pairs >= 0))
        while len(collisions):
            slots[collisions] += 1
            stored_pairs = self._slot_pairs[slots[collisions]]
            collisions = collisions[
                (stored_pairs != pairs[collisions]) & (stored_pairs >= 0)
            ]
        return self._slot_ranks[slots]
