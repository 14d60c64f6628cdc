"""Test the Feistel permutation and round-tripping documents through training shards."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from lessontrail.llm.feistel import FeistelPermutation
from lessontrail.llm.shards import (
    iterate_sequences,
    read_index,
    read_sequences,
    write_training_shards,
)
from lessontrail.llm.vocabulary import BYTE_VOCABULARY, get_tokenizer_path
from tests.llm.support import (
    create_documents_df,
    ordered,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

ROWS = [(doc_id, generate_text(doc_id, 1 + doc_id)) for doc_id in range(30)]
ROWS += [
    ROWS[5],
    (30, None),
    (31, ""),
    (None, "é <|endoftext|> 😀"),
    (32, generate_text(32, 2000)),
]


def write(documents, folder, **overrides):
    defaults = {
        "sequence_tokens": 32,
        "shard_sequences": 40,
        "pack_documents": 10,
        "waves": 2,
    }
    tokenizer_path = get_tokenizer_path(BYTE_VOCABULARY)
    return write_training_shards(
        documents, str(folder), tokenizer_path, **defaults | overrides
    )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shards") / "with space"
    return folder, write(
        with_clashing_columns(create_documents_df(spark, ROWS)), folder
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert sorted(slots) == list(indices) == list(permutation.inverse(slots))


def test_permutation_is_uncorrelated_and_depends_on_key():
    indices = np.arange(20_000)
    slots_a, slots_b = (
        FeistelPermutation(10**12, key).forward(indices) for key in "ab"
    )
    for left, right in (
        (indices, slots_a),
        (slots_a, slots_b),
        (slots_a[1:], slots_a[:-1]),
    ):
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.03


def test_unshuffling_recovers_all_documents(spark, written):
    folder, layout = written
    sequences = list(iterate_sequences(str(folder)))
    token_counts = dict(
        collect_sorted_tuples(read_index(spark, str(folder)), "slot", "n_tokens")
    )
    slots = FeistelPermutation(layout.sequences, layout.key).forward(
        np.arange(layout.sequences)
    )
    token_stream = np.concatenate(
        [sequences[slot][: token_counts[slot]] for slot in slots]
    )
    *documents, remainder = np.split(
        token_stream, np.flatnonzero(token_stream == layout.separator_id) + 1
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_VOCABULARY))
    texts = [tokenizer.decode(ids[:-1].tolist()) for ids in documents]
    assert sorted(texts) == sorted(text or "" for _, text in ROWS) and not len(
        remainder
    )


def test_reading_resumes_at_any_slot(spark, written):
    folder, layout = written
    sequences = [ids.tobytes() for ids in iterate_sequences(str(folder))]
    for slot in (1, 40, 95, layout.sequences, layout.sequences + 1):
        assert [
            ids.tobytes() for ids in iterate_sequences(str(folder), slot)
        ] == sequences[slot:]
    assert collect_sorted_tuples(read_sequences(spark, str(folder), 95)) == ordered(
        [*enumerate(sequences)][95:]
    )


@pytest.mark.parametrize("work", [{"waves": 1}, {"waves": 1, "max_tasks": 2}])
def test_shard_files_are_independent_of_partitioning(spark, written, tmp_path, work):
    write(create_documents_df(spark, ROWS[::-1]).coalesce(1), tmp_path, **work)
    expected, actual = (
        {file.name: file.read_bytes() for file in folder.glob("*.bin")}
        for folder in (written[0], tmp_path)
    )
    assert expected == actual and len(expected) == written[1].shards > 3


def test_rejects_folder_with_existing_shards(spark, written):
    with pytest.raises(FileExistsError):
        write(create_documents_df(spark, ROWS), written[0])
