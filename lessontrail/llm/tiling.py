"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of texts."""

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from xxhash import xxh64_intdigest

# Each Kana or Han character is its own token, since those scripts have no spaces between words.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_TOKEN = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")
_RADIX = np.int64(0x5851F42D4C957F2D)


class Tile(NamedTuple):
    """A contiguous token sequence that occurs in both the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


def hash_tokens(text: str) -> np.ndarray:
    """Hash each alphanumeric token, ignoring case and punctuation."""
    return np.fromiter(
        map(xxh64_intdigest, _TOKEN.findall(text.casefold())), "u8"
    ).view(np.int64)


def hash_windows(tokens: np.ndarray, length: int) -> np.ndarray:
    """Compute the Karp-Rabin hash, modulo ``2 ** 64``, of every window of ``length`` tokens."""
    count = max(len(tokens) - length + 1, 0)
    hashes = tokens[:count].copy()
    for offset in range(1, length):
        hashes *= _RADIX
        hashes += tokens[offset : offset + count]
    return hashes


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest match among unmarked tokens, down to ``min_match`` tokens.

    Tiles never overlap on either side. Ties in length are broken by earliest position in the
    pattern, then in the text. The search length starts high and is halved on each pass, so long
    matches are marked without scanning the many short matches they contain.
    """
    pattern_unmarked = np.ones(len(pattern), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles = []
    for search_length in (4 * min_match, 2 * min_match, min_match):
        matches = _find_maximal_matches(
            pattern, pattern_unmarked, text, text_unmarked, search_length
        )
        queue = sorted((-match.length, match) for match in matches)
        while queue:
            _, match = heapq.heappop(queue)
            pattern_view = pattern_unmarked[match.pattern_start :][: match.length]
            text_view = text_unmarked[match.text_start :][: match.length]
            unmarked = pattern_view & text_view
            if unmarked.all():
                pattern_view[:] = text_view[:] = False
                tiles.append(match)
                continue
            for offset, length in _find_runs(unmarked, search_length):
                submatch = Tile(
                    match.pattern_start + offset, match.text_start + offset, length
                )
                heapq.heappush(queue, (-length, submatch))
    return sorted(tiles)


def _find_runs(flags: np.ndarray, min_length: int) -> list[tuple[int, int]]:
    """Return the start and length of each run of at least ``min_length`` true values."""
    bounds = np.flatnonzero(np.diff(flags, prepend=False, append=False)).tolist()
    return [
        (lo, hi - lo)
        for lo, hi in zip(bounds[::2], bounds[1::2])
        if hi - lo >= min_length
    ]


def _iter_unmarked_windows(
    tokens: np.ndarray, unmarked: np.ndarray, length: int
) -> Iterator[tuple]:
    """Yield (hash, start, previous token in run, remaining run length) per unmarked window."""
    for run_start, run_length in _find_runs(unmarked, length):
        run = tokens[run_start : run_start + run_length]
        windows = zip(hash_windows(run, length).tolist(), [None, *run.tolist()])
        for offset, (window_hash, prev_token) in enumerate(windows):
            yield window_hash, run_start + offset, prev_token, run_length - offset


def _find_maximal_matches(
    pattern: np.ndarray,
    pattern_unmarked: np.ndarray,
    text: np.ndarray,
    text_unmarked: np.ndarray,
    search_length: int,
) -> Iterator[Tile]:
    # Windows are also indexed by their previous token: if it is the same on both sides,
    # the match started earlier and has already been found.
    window_index = defaultdict(lambda: defaultdict(list))
    for window_hash, start, prev_token, remaining in _iter_unmarked_windows(
        pattern, pattern_unmarked, search_length
    ):
        window_index[window_hash][prev_token].append((start, remaining))
    for window_hash, text_start, prev_token, text_remaining in _iter_unmarked_windows(
        text, text_unmarked, search_length
    ):
        for pattern_prev_token, windows in window_index.get(window_hash, {}).items():
            if prev_token is not None and prev_token == pattern_prev_token:
                continue
            for start, remaining in windows:
                max_length = min(remaining, text_remaining)
                is_equal = (
                    pattern[start:][:max_length] == text[text_start:][:max_length]
                )
                length = max_length if is_equal.all() else int(is_equal.argmin())
                if length >= search_length:
                    yield Tile(start, text_start, length)
