"""Test the pipeline end to end, along with behavior common to all operators."""

import re

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lessontrail.llm import queries
from lessontrail.llm.chat import (
    digest_conversations,
    format_conversations,
    parse_formatted,
)
from lessontrail.llm.merges import ID_TYPE
from lessontrail.llm.vocabulary import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    get_tokenizer_path,
)
from tests.llm.support import (
    create_documents_df,
    create_df,
    ordered,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

PYTHON_WORKER_QUERIES = [
    queries.benchmark_decontamination,
    queries.training_shards,
    queries.simhash_near_dedup,
    queries.secret_scan,
    queries.warc_round_trip,
    queries.bpe_round_trip,
]


def write_corpus(spark, output_dir, documents=(), benchmark=()):
    tables = {
        "documents": with_clashing_columns(create_documents_df(spark, documents)),
        "benchmark": create_df(spark, benchmark, "item_id long, text string"),
        "pages": create_df(spark, [], "page_id long, url string, html string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"))


def test_pipeline_applies_every_stage(spark, tmp_path):
    footer = generate_text(100, 5)
    item = generate_text(101, 20)
    long_text = generate_text(102, 50_000)
    unchanged_docs = [
        (1, f"{generate_text(1)}\n{footer}"),
        (3, long_text),
        (None, generate_text(4)),
    ]
    documents = [
        *unchanged_docs,
        unchanged_docs[0],
        (2, f"{generate_text(2)}\n{footer}!", None),
        (5, None),
        (6, ""),
        (7, generate_text(7).upper()),
        (8, long_text),
        (9, f"{long_text} and a tail"),
        (10, f"{generate_text(10)} {item}"),
    ]
    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents, [(1, item)])
    )
    reference = Tokenizer.from_file(get_tokenizer_path(WORD_VOCABULARY))
    assert collect_sorted_tuples(result, "doc_id", "ids") == ordered(
        (doc_id, np.array(reference.encode(text).ids, ID_TYPE).tobytes())
        for doc_id, text in [*unchanged_docs, (2, generate_text(2))]
    )


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_empty_turns_table_yields_no_conversations(spark):
    turns = create_df(spark, [], "conv_id long, turn long, role string, text string")
    tokenizer = get_tokenizer_path(BYTE_VOCABULARY)
    parsed = parse_formatted(format_conversations(turns, tokenizer), tokenizer)
    assert digest_conversations(parsed).collect() == []
