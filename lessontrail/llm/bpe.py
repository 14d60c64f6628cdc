"""Encode documents as BPE token ids and decode them, without a shuffle.

Each task streams its texts through the encoder or decoder in ``transducers``. The ``ids`` column
is binary, with four little-endian bytes per id, so a trainer can memory-map it without parsing.
"""

from collections.abc import Iterator
from functools import partial
from itertools import tee

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from lessontrail.llm.corpus import doc_id, text_or_empty
from lessontrail.llm.merges import ID_TYPE
from lessontrail.llm.tasks import map_rows
from lessontrail.llm.transducers import StreamDecoder, StreamEncoder
from lessontrail.llm.vocabulary import load_vocabulary, broadcast_vocabulary


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str,
    match_special: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Encode rows of ``doc_id`` and ``text`` into ``doc_id``, ``n_tokens`` and ``ids``.

    ``tokenizer_path`` points to a vocabulary file, and the ids match those its library produces.
    ``round_trip`` also decodes the ids into a ``decoded`` column in the same pass. Null text is
    treated as empty and has no tokens. Duplicate rows and null document ids are preserved, and
    other columns are ignored.
    """
    definition = broadcast_vocabulary(documents.sparkSession, tokenizer_path)
    encoded = map_rows(
        documents.select(doc_id(), text_or_empty()),
        partial(_encode_partition, definition, match_special, round_trip),
        "doc_id long, n_tokens long, ids binary, decoded string",
    )
    return encoded if round_trip else encoded.drop("decoded")


def decode_documents(
    encoded: DataFrame, tokenizer_path: str, readable: bool = False
) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Null ``ids`` are treated as empty. See ``StreamDecoder`` for ``readable`` and for the handling
    of ids that do not decode to valid text.
    """
    definition = broadcast_vocabulary(encoded.sparkSession, tokenizer_path)
    rows = encoded.select(doc_id(), "ids")
    return map_rows(
        rows,
        partial(_decode_partition, definition, readable),
        "doc_id long, text string",
    )


def _encode_partition(
    definition: Broadcast, match_special: bool, round_trip: bool, rows: Iterator[tuple]
) -> Iterator[tuple]:
    vocabulary = load_vocabulary(definition.value)
    encoder = StreamEncoder(vocabulary, match_special)
    decoder = StreamDecoder(vocabulary)
    rows, text_rows = tee(rows)
    for (document_id, _), ids in zip(
        rows, encoder.encode_texts(text for _, text in text_rows)
    ):
        decoded = decoder.decode(np.frombuffer(ids, ID_TYPE)) if round_trip else None
        yield document_id, len(ids) // ID_TYPE.itemsize, ids, decoded


def _decode_partition(
    definition: Broadcast, readable: bool, rows: Iterator[tuple]
) -> Iterator[tuple]:
    decoder = StreamDecoder(load_vocabulary(definition.value), readable)
    for document_id, ids in rows:
        yield document_id, decoder.decode(np.frombuffer(ids or b"", ID_TYPE))
