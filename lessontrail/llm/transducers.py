"""Streaming BPE encoding and decoding with bounded buffering.

A token is emitted as soon as it is stable: when its word has ended, or when the lookahead required
by the merge list has been read. Ids are packed as little-endian unsigned 32-bit integers.
"""

import codecs
import re
import string
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lessontrail.llm.merges import (
    ID_TYPE,
    MAX_SHORT_WORD_BYTES,
    MergeList,
    to_binary_array,
    get_offsets,
)
from lessontrail.llm.vocabulary import Vocabulary

_CHUNK_SIZE = 1 << 18
_BLOCK_CHARS = 6 << 20
_CHARS_PER_TEXT = 128
_CONTEXT_CHARS = 32

# Unicode White_Space characters. No word crosses from non-whitespace into whitespace, so text can
# be split there into segments that are encoded independently.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_FIRST_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]*")
_LAST_PIECE_REVERSED = re.compile(f"[^{_SPACE}]*[{_SPACE}]*")

# A segment of Latin-1 letters is a single word and only needs case and leading-space normalisation.
_PLAIN_PIECE = f"^ ?[A-Za-zÀ-ÖØ-öø-ÿ]{{1,{MAX_SHORT_WORD_BYTES // 2 - 1}}}$"

# Byte classes, numbered from 0: ASCII whitespace; a possible lead byte of other whitespace; an
# ASCII letter; punctuation that ends an alphabetic word; anything else.
_BYTE_KINDS = (
    b"\t\n\v\f\r ",
    b"\xc2\xe1\xe2\xe3",
    string.ascii_letters.encode(),
    b'.,:;!?")#$%&*',
)
_BLANK, _MAYBE_BLANK, _LETTER, _MARK, _OTHER = range(5)
_KIND_OF_BYTE = bytes(
    next((kind for kind, members in enumerate(_BYTE_KINDS) if byte in members), _OTHER)
    for byte in range(256)
)
_SELF_TEST_TEXT = "It's  A.b, (c)!\n\nÉté\tßÿ 12345 x \n y.\n" + " ".join(
    map(chr, range(0xC0, 0x100))
)


class MergeTransducer:
    """Incrementally applies BPE merges to the bytes of a word of any length."""

    def __init__(self, merges: MergeList):
        self._merges = merges
        # Keep one extra byte, because the last byte's token changes if it ends the word.
        self._margin = merges.lookahead + 1
        self.held = b""

    def push(self, data: bytes, ends_word: bool) -> list[int]:
        """Append bytes to the current word and return the tokens that later input cannot change."""
        stable_ids, step = [], 2 * self._margin
        for start in range(0, len(data), step):
            self.held += data[start : start + step]
            if len(self.held) > step:
                stable_ids += self._release()
        if ends_word:
            stable_ids += self._merges.merge(self.held, ends_word=True)
            self.held = b""
        return stable_ids

    def _release(self) -> Iterator[int]:
        for token in self._merges.merge(self.held, ends_word=False):
            if len(self.held) - self._merges.lengths[token] < self._margin:
                return
            self.held = self.held[self._merges.lengths[token] :]
            yield token


class StreamEncoder:
    """Encodes text incrementally, producing the same ids regardless of chunk boundaries.

    With ``match_special``, special token strings in the text are mapped to their ids. Otherwise
    they are encoded as ordinary text, which is required for untrusted input.
    """

    def __init__(self, vocabulary: Vocabulary, match_special: bool):
        self._vocabulary = vocabulary
        self._match_special = match_special
        self._context = _CONTEXT_CHARS + max(
            map(len, vocabulary.special_ids), default=0
        )
        self._merger = MergeTransducer(vocabulary.merges)
        self._tail = ""
        probe = vocabulary.words(" A")[0]
        self._drops_spaces = not probe.startswith(b" ")
        self._lowers = probe.endswith(b"a")
        test_text = _SELF_TEST_TEXT + "x".join(vocabulary.special_ids)
        if self._encode_block([test_text]) != [self._transduce(test_text)]:
            raise ValueError(
                "this vocabulary's rules for cutting words are not supported"
            )

    @property
    def held(self) -> int:
        """Number of buffered characters and bytes waiting for more input."""
        return len(self._tail) + len(self._merger.held)

    def encode_texts(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Yield the packed ids of each complete text, reading a few megabytes ahead."""
        block, size = [], 0
        for text in texts:
            block.append(text)
            size += len(text) + _CHARS_PER_TEXT
            if size >= _BLOCK_CHARS:
                yield from self._encode_whole(block)
                block, size = [], 0
        yield from self._encode_whole(block)

    def feed(self, chunk: str) -> bytes:
        """Consume a chunk of text and return the ids that have become stable."""
        text = self._tail + chunk
        boundary = len(text) - _LAST_PIECE_REVERSED.match(text[::-1]).end()
        ids, self._tail = self._encode_pieces(text[:boundary]), text[boundary:]
        return (
            ids + self._shorten_tail() if len(self._tail) > 4 * self._context else ids
        )

    def finish(self) -> bytes:
        """Flush the remaining ids and reset the encoder for the next text."""
        tail, self._tail = self._tail, ""
        return self._transduce(tail)

    def _encode_whole(self, texts: list[str]) -> Iterator[bytes]:
        """Batch-encode single-chunk texts, which need no buffering, and stream longer ones."""
        short_ids = self._encode_block(
            [text if len(text) <= _CHUNK_SIZE else "" for text in texts]
        )
        for text, ids in zip(texts, short_ids):
            if len(text) > _CHUNK_SIZE:
                chunks = [
                    self.feed(text[i : i + _CHUNK_SIZE])
                    for i in range(0, len(text), _CHUNK_SIZE)
                ]
                ids = b"".join([*chunks, self.finish()])
            yield ids

    def _encode_pieces(self, text: str) -> bytes:
        """Encode complete segments, the first of which may continue a buffered word."""
        continuation = _FIRST_PIECE.match(text)[0] if self._merger.held else ""
        return (
            self._transduce(continuation)
            + self._encode_block([text[len(continuation) :]])[0]
        )

    def _encode_block(self, texts: list[str]) -> list[bytes]:
        """Encode texts that contain only complete words, encoding each distinct segment once."""
        encoded = [text.encode() for text in texts]
        data = b"".join(encoded)
        text_offsets = np.cumsum([0, *map(len, encoded)])
        if not data:
            return encoded
        is_boundary = _find_safe_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(boundaries, data).dictionary_encode()
        ids = self._encode_distinct(segments.dictionary.view(pa.string())).take(
            segments.indices
        )
        output_offsets = get_offsets(ids)[np.searchsorted(boundaries, text_offsets)]
        return to_binary_array(output_offsets, ids.buffers()[2]).to_pylist()

    def _encode_distinct(self, segments: pa.StringArray) -> pa.BinaryArray:
        is_plain = pc.match_substring_regex(segments, _PLAIN_PIECE)
        words = segments.filter(is_plain)
        others = segments.filter(pc.invert(is_plain)).to_pylist()
        if self._drops_spaces:
            words = pc.ascii_ltrim(words, " ")
        if self._lowers:
            words = pc.utf8_lower(words)
        other_ids = pa.array(
            [self._transduce(segment) for segment in others], pa.binary()
        )
        plain_ids = self._vocabulary.merges.merge_short_words(words.view(pa.binary()))
        mask = is_plain.to_numpy(zero_copy_only=False)
        indices = np.where(mask, len(others) + np.cumsum(mask), np.cumsum(~mask)) - 1
        return pa.concat_arrays([other_ids, plain_ids]).take(indices)

    def _transduce(self, segment: str, ends_word: bool = True) -> bytes:
        ids, words = [], self._words(segment)
        for position, word in enumerate(words, 1):
            if isinstance(word, int):
                ids.append(word)
            else:
                ids += self._merger.push(word, ends_word or position < len(words))
        return np.array(ids, ID_TYPE).tobytes()

    def _words(self, text: str) -> list[bytes | int]:
        return self._vocabulary.words(text, self._match_special)

    def _shorten_tail(self) -> bytes:
        """Encode most of a long run without spaces, splitting where tokenization is unaffected."""
        tail, context = self._tail, self._context
        for pos in range(len(tail) - context, len(tail) - 3 * context, -1):
            if unicodedata.category(tail[pos]).startswith("M"):
                continue
            before = tail[pos - context : pos]
            after = tail[pos : pos + context]
            left = self._words(before)
            right = self._words(after)
            combined = self._words(before + after)
            is_word_boundary = left + right == combined
            if is_word_boundary or _join_at_boundary(left, right) == combined:
                self._tail = tail[pos:]
                return self._transduce(tail[:pos], ends_word=is_word_boundary)
        return b""


class StreamDecoder:
    """Decodes ids incrementally, buffering only the bytes of an incomplete character.

    Invalid UTF-8 is replaced with U+FFFD, and unknown ids are skipped. If the vocabulary file
    defines no decoder, the raw token strings are joined with spaces, as in the ``tokenizers``
    library. Set ``readable`` to decode them to text instead.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        self._is_spaced = not (readable or vocabulary.decodes_to_bytes)
        self._spellings = _spellings(vocabulary, self._is_spaced)
        self._has_begun, self._unfinished = False, b""

    def decode(self, ids: np.ndarray) -> str:
        """Decode a complete sequence of ids."""
        chunks = [
            self.feed(ids[i : i + _CHUNK_SIZE]) for i in range(0, len(ids), _CHUNK_SIZE)
        ]
        return "".join([*chunks, self.finish()])

    def feed(self, ids: np.ndarray) -> str:
        """Consume a chunk of ids and return the characters they complete."""
        token_bytes = self._spellings.take(ids[ids < len(self._spellings)])
        if not len(token_bytes):
            return ""
        start = int(self._is_spaced and not self._has_begun)
        data = (
            self._unfinished
            + token_bytes.buffers()[2][start : token_bytes.total_values_length]
        )
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self._has_begun, self._unfinished = True, data[consumed:]
        return text

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next sequence."""
        pending, self._has_begun, self._unfinished = self._unfinished, False, b""
        return pending.decode(errors="replace")


def _find_safe_boundaries(data: bytes) -> np.ndarray:
    """Return a boolean mask of offsets where UTF-8 text can be split without breaking a word.

    Boundaries fall before the last whitespace character preceding a word, after that character
    unless it is a space (which may belong to the word), and between a letter and punctuation.
    """
    kinds = np.frombuffer(data.translate(_KIND_OF_BYTE), np.uint8)
    precedes_word = (kinds[:-1] == _BLANK) & (kinds[1:] > _MAYBE_BLANK)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = precedes_word
    is_boundary[1:-1] |= precedes_word & (
        np.frombuffer(data, np.uint8)[:-1] != ord(" ")
    )
    is_boundary[1:-1] |= (kinds[:-1] == _LETTER) & (kinds[1:] == _MARK)
    return is_boundary


@lru_cache(maxsize=2)
def _spellings(vocabulary: Vocabulary, is_spaced: bool) -> pa.BinaryArray:
    space_prefixed = (f" {token}".encode() for token in vocabulary.tokens)
    return pa.array(
        space_prefixed if is_spaced else vocabulary.token_bytes(), pa.binary()
    )


def _join_at_boundary(
    left: list[bytes | int], right: list[bytes | int]
) -> list[bytes | int] | None:
    """Concatenate two word lists, merging the two words at the boundary.

    Returns ``None`` if either list is empty or has a special token at the boundary.
    """
    if left and right and isinstance(left[-1], bytes) and isinstance(right[0], bytes):
        return [*left[:-1], left[-1] + right[0], *right[1:]]
    return None
