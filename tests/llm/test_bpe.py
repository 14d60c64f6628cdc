"""Test the streaming encoder and decoder against ``tokenizers``, which defines the vocabulary format."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lessontrail.llm import queries
from lessontrail.llm.bpe import decode_documents, encode_documents
from lessontrail.llm.corpus import read_table
from lessontrail.llm.merges import ID_TYPE, MergeList, compute_lookahead
from lessontrail.llm.transducers import MergeTransducer, StreamDecoder, StreamEncoder
from lessontrail.llm.vocabulary import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    Vocabulary,
    get_tokenizer_path,
)
from tests.llm.support import (
    create_documents_df,
    ordered,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0 　'.,!\"<|>-=19aAzéÉßÿİΣς한春😀̣́가K",
    *[
        "  ",
        "'s",
        "'LL",
        " the",
        "tion",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module", params=[WORD_VOCABULARY, BYTE_VOCABULARY])
def codec(request):
    with open(get_tokenizer_path(request.param), encoding="utf-8") as source:
        tokenizer_json = source.read()
    vocabulary = Vocabulary(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    return StreamEncoder(vocabulary, True), StreamDecoder(vocabulary), reference


def encode_to_bytes(tokenizer, text):
    return np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
    ).tobytes()


@settings(max_examples=150, deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=8))
def test_encoding_matches_reference(codec, texts):
    encoder, _, reference = codec
    assert list(encoder.encode_texts(texts)) == [
        encode_to_bytes(reference, text) for text in texts
    ]


def test_chunked_encoding_matches_reference_with_bounded_buffer(codec):
    (encoder, _, reference), rng = codec, random.Random(10)
    for _ in range(60):
        fragments = ["e", *rng.sample(FRAGMENTS, rng.randint(0, 5))]
        text = "".join(rng.choices(fragments, k=1500))
        chunk_size = rng.choice([7, 50, 400])
        ids = b""
        for start in range(0, len(text), chunk_size):
            ids += encoder.feed(text[start : start + chunk_size])
            assert encoder.held < 1000
        assert ids + encoder.finish() == encode_to_bytes(reference, text)


@settings(max_examples=300, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_lookahead_is_sufficient_for_any_merge_list(rng):
    lengths, merges = [1, 1], {}
    for _ in range(rng.randint(0, 10)):
        pair = tuple(rng.choices(range(len(lengths)), k=2))
        if merges.setdefault(pair, len(lengths)) == len(lengths):
            lengths.append(lengths[pair[0]] + lengths[pair[1]])
    ranked_merges = [(*pair, merged_id) for pair, merged_id in merges.items()]
    merge_list = MergeList(ranked_merges, lengths, [0, 1], [0, 1])
    word = bytes(rng.choices([0, 1], k=200))
    transducer = MergeTransducer(merge_list)
    streamed = [
        token for byte in word for token in transducer.push(bytes([byte]), False)
    ]
    assert streamed + transducer.push(b"", True) == merge_list.merge(word, True)


def test_merge_chain_determines_lookahead():
    assert (
        compute_lookahead([(2, 3, 4), (1, 2, 5), (0, 1, 6)], [1, 1, 1, 1, 2, 2, 2]) == 3
    )
    with pytest.raises(ValueError, match="earlier merge"):
        compute_lookahead([(2, 0, 3), (0, 1, 2)], [1, 1, 2, 3])


def test_incremental_decoding_matches_reference(codec):
    (_, decoder, reference), rng = codec, random.Random(11)
    for _ in range(100):
        ids = [
            rng.randrange(rng.choice([256, 52_000])) for _ in range(rng.randint(0, 30))
        ]
        text = (
            "".join(decoder.feed(np.array([token_id])) for token_id in ids)
            + decoder.finish()
        )
        assert text == reference.decode(ids, skip_special_tokens=False)


def test_sample_digests_match_reference(spark, sample):
    reference = Tokenizer.from_file(get_tokenizer_path(WORD_VOCABULARY))
    expected = []
    for doc_id, text in collect_sorted_tuples(
        read_table(spark, sample, "documents"), "doc_id", "text"
    ):
        ids = np.frombuffer(encode_to_bytes(reference, text), ID_TYPE)
        decoded = reference.decode(ids.tolist(), skip_special_tokens=False).encode()
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, decoded))
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, sample)) == ordered(
        expected
    )


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice 😀"),
        (3, "twice 😀"),
        (None, " \n"),
        (4, "ab" * 140_000),
    ]
    rows.append((5, generate_text(1, 100_000)))
    tokenizer = get_tokenizer_path(BYTE_VOCABULARY)
    encoded = encode_documents(
        with_clashing_columns(create_documents_df(spark, rows)), tokenizer
    )
    assert collect_sorted_tuples(decode_documents(encoded, tokenizer)) == ordered(
        (i, t or "") for i, t in rows
    )
