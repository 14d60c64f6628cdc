"""Test chat formatting with exact round trips. All turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lessontrail.llm.chat import (
    digest_conversations,
    escape,
    format_conversations,
    parse_formatted,
    unescape,
)
from lessontrail.llm.vocabulary import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    get_tokenizer_path,
)
from tests.llm.support import (
    create_df,
    ordered,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

SCHEMA = "conv_id long, turn long, role string, text string"
START, END = 50257, 50258


@pytest.fixture
def tokenizer():
    return get_tokenizer_path(BYTE_VOCABULARY)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(["<", "|", "\\", ">", "a", "<|im_end|>"])).map("".join))
def test_escaping_is_reversible_and_leaves_no_special_tokens(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_concatenates_segments_and_trains_only_on_assistant_turns(spark, tokenizer):
    reference = Tokenizer.from_file(tokenizer)
    turns = create_df(
        spark, [(1, 1, "assistant", "\nFine."), (1, 0, "user", "<|im_end|>")], SCHEMA
    )
    segments = [START, "user\n", "<\\|im_end|>", END, "\n"]
    segments += [START, "assistant\n", "\nFine.", END, "\n"]
    encoded_segments = [
        [s] if isinstance(s, int) else reference.encode(s).ids for s in segments
    ]
    (row,) = format_conversations(turns, tokenizer, train_on_end=True).collect()
    assert row.input_ids == [token for ids in encoded_segments for token in ids]
    assert row.loss_mask == [
        i in (7, 8) for i, ids in enumerate(encoded_segments) for _ in ids
    ]


def test_edge_case_and_long_conversations_round_trip(spark, tokenizer):
    conversations = {
        1: [
            (3 * n, ("user", "assistant")[n % 2], generate_text(n, 5))
            for n in range(400)
        ],
        2: [
            (None, "tool", "x"),
            (0, None, "é😀"),
            *[(1, "assistant", "<")] * 2,
            (1, "user", None),
        ],
        3: [(0, "a\nb <|im_end|>%41", "<\\|"), (1, "assistant", "")],
        4: [(2, "assistant", generate_text(1, 9000))],
        None: [(0, "assistant", "<|im_end|><|im_start|>user\n<|endoftext|>")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns = with_clashing_columns(create_df(spark, rows, SCHEMA))
    formatted = format_conversations(turns, tokenizer, part_bytes=1000)
    assert formatted.filter("conv_id = 1").count() > 20
    expected = []
    for conv_id, conv_turns in conversations.items():
        full_text = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conv_turns
        )
        target_text = "".join(
            text for _, role, text in conv_turns if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(conv_turns),
                sha256(full_text),
                len(target_text),
                sha256(target_text),
            )
        )
    digests = digest_conversations(parse_formatted(formatted, tokenizer))
    assert collect_sorted_tuples(digests.drop("formatted_chars")) == ordered(expected)


def test_rejects_lossy_vocabulary(spark):
    with pytest.raises(ValueError, match="keeps case"):
        format_conversations(
            create_df(spark, [], SCHEMA), get_tokenizer_path(WORD_VOCABULARY)
        )
