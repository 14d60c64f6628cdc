"""Encode conversations as token ids with a loss mask, applying the chat template at token level.

A turn is ``<|im_start|>``, role, newline, text, ``<|im_end|>``, newline. Role and text are encoded
separately, so no token crosses a mask boundary. The two markers use reserved ids just past the
vocabulary, which no text can produce. Marker-like sequences in the text are also escaped, so the
rendered string is unambiguous too.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, tee
from operator import itemgetter
from urllib.parse import quote, unquote

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessontrail.llm.corpus import text_or_empty
from lessontrail.llm.merges import ID_TYPE
from lessontrail.llm.tasks import map_rows
from lessontrail.llm.transducers import StreamDecoder, StreamEncoder
from lessontrail.llm.vocabulary import Vocabulary, load_vocabulary, broadcast_vocabulary

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_BUCKET_BITS = 8
_TURN_OVERHEAD_BYTES = len(TURN_START) + len(TURN_END) + 2
_CONTROL_PREFIX = re.compile(r"<(?=\\*\|)")
_ESCAPED_CONTROL_PREFIX = re.compile(r"<\\(?=\\*\|)")

_PART_KEY_SCHEMA = (
    "conv_id long, part struct<stretch: long, number: long>, is_whole boolean"
)
_CONTENT_SCHEMA = (
    "roles array<string>, texts array<string>, trained_text string, rendered string"
)
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """Escape control sequences by adding one backslash between every ``<`` and ``|``."""
    return _CONTROL_PREFIX.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return _ESCAPED_CONTROL_PREFIX.sub("<", text)


def get_turn_marker_ids(vocabulary: Vocabulary) -> tuple[int, int]:
    """Return the reserved token ids for the start and end of a turn."""
    return len(vocabulary.tokens), len(vocabulary.tokens) + 1


def format_conversations(
    turns: DataFrame,
    tokenizer: str,
    trained_role: str = "assistant",
    train_on_end: bool = False,
    part_bytes: int = 1 << 18,
) -> DataFrame:
    """Encode rows of ``conv_id``, ``turn``, ``role`` and ``text``, ignoring other columns.

    Returns ``conv_id``, ``part``, ``is_whole``, ``input_ids`` and ``loss_mask``. The mask covers
    the text of ``trained_role`` turns, plus their end markers if ``train_on_end`` is set. To limit
    task memory, long conversations are split every 256 turn numbers and after ``part_bytes``. The
    rows of a split conversation have ``is_whole`` set to false and must be concatenated in
    ``part`` order.

    A null text or role is treated as empty. Turns are ordered by ``turn``, nulls first, then by
    role and text. Duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    """
    definition = broadcast_vocabulary(turns.sparkSession, tokenizer)
    if not load_vocabulary(definition.value).is_lossless:
        raise ValueError(
            "chat formatting needs a vocabulary that keeps case and white space"
        )
    conv_id, turn = (
        F.col(name).cast("long").alias(name) for name in ("conv_id", "turn")
    )
    section_key = F.struct(
        conv_id, F.shiftright(turn, _TURN_BUCKET_BITS).alias("stretch")
    )
    rows = turns.select(
        section_key.alias("section"), turn, text_or_empty("role"), text_or_empty()
    )
    is_only_section = F.count("*").over(Window.partitionBy("section.conv_id")) == 1
    sections = rows.select("section").distinct().withColumn("is_alone", is_only_section)

    # The join, windows and aggregation share a single shuffle of the text data.
    section_window = Window.partitionBy("section")
    running_window = section_window.orderBy("turn", "role", "text").rowsBetween(
        Window.unboundedPreceding, 0
    )
    turn_bytes = F.octet_length("role") + F.octet_length("text") + _TURN_OVERHEAD_BYTES
    parts = (
        rows.join(sections, "section")
        .withColumn("offset", F.sum(turn_bytes).over(running_window) - turn_bytes)
        .withColumn("number", F.floor(F.col("offset") / part_bytes))
        .withColumn(
            "is_whole", F.col("is_alone") & (F.max("number").over(section_window) == 0)
        )
        .groupBy("section", "number", "is_whole")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "role", "text"))).alias(
                "turns"
            )
        )
        .withColumn("part", F.struct("section.stretch", "number"))
    )
    return map_rows(
        parts.select("section.conv_id", "part", "is_whole", "turns.role", "turns.text"),
        partial(_encode_parts, definition, trained_role, train_on_end),
        f"{_PART_KEY_SCHEMA}, input_ids array<int>, loss_mask array<boolean>",
    )


def parse_formatted(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Decode the output of ``format_conversations`` using only its token ids and loss mask.

    For each ``conv_id`` and ``part``, returns the unescaped ``roles``, ``texts`` and
    ``trained_text`` (the text covered by the loss mask), plus the ``rendered`` string.
    """
    return map_rows(
        formatted.select("conv_id", "part", "is_whole", "input_ids", "loss_mask"),
        partial(_parse_parts, broadcast_vocabulary(formatted.sparkSession, tokenizer)),
        f"{_PART_KEY_SCHEMA}, {_CONTENT_SCHEMA}",
    )


def digest_conversations(parsed: DataFrame) -> DataFrame:
    """Compute audit counts and SHA-256 digests per conversation from ``parse_formatted`` output.

    Single-part conversations are hashed before the shuffle. Each multipart conversation is
    streamed through one task, because its parts must be hashed in order.
    """
    rows = map_rows(
        parsed,
        _digest_single_part,
        f"{_PART_KEY_SCHEMA}, digest struct<{_DIGEST_SCHEMA}>, {_CONTENT_SCHEMA}",
    )
    sorted_parts = rows.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    digests = map_rows(
        sorted_parts,
        _digest_multipart,
        f"conv_id long, digest struct<{_DIGEST_SCHEMA}>",
    )
    return digests.select("conv_id", "digest.*")


def _encode_parts(
    definition: Broadcast, trained_role: str, train_on_end: bool, parts: Iterator[tuple]
) -> Iterator[tuple]:
    vocabulary = load_vocabulary(definition.value)
    encoder = StreamEncoder(vocabulary, match_special=False)
    start, end = (
        np.array([marker], ID_TYPE).tobytes()
        for marker in get_turn_marker_ids(vocabulary)
    )
    (newline,) = encoder.encode_texts(["\n"])
    parts, lookahead = tee(parts)
    encoded = encoder.encode_texts(
        segment
        for *_, roles, texts in lookahead
        for role, text in zip(roles, texts)
        for segment in (quote(role) + "\n", escape(text))
    )
    for *part_key, roles, _ in parts:
        turns = [(start, next(encoded), next(encoded), end, newline) for _ in roles]
        segments = [segment for turn in turns for segment in turn]
        ids = np.frombuffer(b"".join(segments), ID_TYPE).astype(np.int32)
        # One prefix sum gives the segment offsets; a second builds the mask from boundary deltas.
        ends = (
            np.cumsum(list(map(len, segments))).reshape(len(turns), -1)
            // ID_TYPE.itemsize
        )
        _, header_end, text_end, marker_end, _ = ends[
            [role == trained_role for role in roles]
        ].T
        mask_deltas = np.zeros(len(ids), np.int8)
        mask_deltas[header_end] += 1
        mask_deltas[marker_end if train_on_end else text_end] -= 1
        yield *part_key, ids, np.cumsum(mask_deltas) > 0


def _parse_parts(definition: Broadcast, parts: Iterator[tuple]) -> Iterator[tuple]:
    vocabulary = load_vocabulary(definition.value)
    decode, (start_id, end_id) = StreamDecoder(vocabulary).decode, get_turn_marker_ids(
        vocabulary
    )
    for *part_key, ids, mask in parts:
        roles = []
        texts = []
        trained_texts = []
        rendered = []
        starts = np.flatnonzero(ids == start_id)
        for start, end, next_start in zip(
            starts, np.flatnonzero(ids == end_id), [*starts[1:], len(ids)]
        ):
            body = decode(ids[start + 1 : end])
            role, _, text = body.partition("\n")
            roles.append(unquote(role))
            texts.append(unescape(text))
            trained_texts.append(
                unescape(decode(ids[start:next_start][mask[start:next_start]]))
            )
            rendered += [TURN_START, body, TURN_END, decode(ids[end + 1 : next_start])]
        yield *part_key, roles, texts, "".join(trained_texts), "".join(rendered)


def _digest_single_part(parts: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, part, is_whole, *content in parts:
        payload = (
            (_compute_digest([content]), *[None] * len(content))
            if is_whole
            else (None, *content)
        )
        yield conv_id, part, is_whole, *payload


def _digest_multipart(rows: Iterator[tuple]) -> Iterator[tuple]:
    parts = ((conv_id, digest, content) for conv_id, _, _, digest, *content in rows)
    for (conv_id, digest), group in groupby(parts, key=itemgetter(0, 1)):
        yield conv_id, digest or _compute_digest(content for *_, content in group)


def _compute_digest(contents: Iterable[list]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = Counter()
    for roles, texts, trained_text, rendered in contents:
        for role, text in zip(roles, texts):
            turns_hash.update(f"{role}\n{text}\n".encode())
        loss_hash.update(trained_text.encode())
        counts.update(
            n_turns=len(roles),
            loss_chars=len(trained_text),
            formatted_chars=len(rendered),
        )
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
