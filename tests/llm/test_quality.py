"""Test quality metrics against a Python reference, and host filtering on synthetic sites."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from lessontrail.llm import queries
from lessontrail.llm.corpus import read_table
from lessontrail.llm.quality import assess_documents, fit_beta_prior, filter_by_quality
from tests.llm.support import (
    create_documents_df,
    create_df,
    ordered,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile("[^ \t-\r]+")


def reference_metrics(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(8)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b\n",
        "a\t",
        "é😀# ",
        "\r\n",
        "\xa0",
        "\x1c",
        "\v",
        " ",
    ]
    texts = [
        "".join(rng.choices(fragments[:n], k=60))
        for n in range(1, 12)
        for _ in range(15)
    ]
    texts += [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        generate_text(1, 20),
        generate_text(2, 19),
    ]
    texts.append(f"{generate_text(3, 100_000)} {generate_text(3, 10)}")
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    result_df = assess_documents(create_documents_df(spark, rows))
    assert collect_sorted_tuples(result_df, "doc_id", *BASE_METRIC_COLUMNS) == ordered(
        (i, *reference_metrics(text)) for i, text in rows
    )


def test_filter_drops_low_quality_hosts_unless_sample_is_small(spark):
    def make_pages(source, num_good, num_bad):
        return [(generate_text(seed), source) for seed in range(num_good)] + [
            ("spam", source)
        ] * num_bad

    pages = make_pages("https://WWW.Farm.example:8080/a?b", 5, 40) + make_pages(
        "farm.example", 5, 40
    )
    pages += (
        make_pages("unlucky.example", 1, 3)
        + make_pages(None, 1, 30)
        + make_pages("", 1, 0)
    )
    for host_id in range(20):
        pages += make_pages(f"{host_id}.example", 27, 3)
    rows = [(doc_id, *page) for doc_id, page in enumerate(pages)]
    rows += [rows[-4], (None, generate_text(0), "0.example"), (-1, None, "0.example")]
    documents_df = with_clashing_columns(create_documents_df(spark, rows))
    filtered_df = filter_by_quality(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "host") == ordered(
        (doc_id, "host")
        for doc_id, text, source in rows
        if text not in ("spam", None) and "farm" not in (source or "").lower()
    )


def test_fit_beta_prior_recovers_simulated_parameters(spark):
    rng = np.random.default_rng(3)
    doc_counts = rng.integers(1, 200, 4000)
    failure_counts = rng.binomial(doc_counts, rng.beta(6, 24, len(doc_counts)))
    hosts_df = create_df(
        spark,
        zip(doc_counts.tolist(), failure_counts.tolist()),
        "documents long, failures long",
    )
    prior = fit_beta_prior(hosts_df)
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 30), rel=0.1)


def test_quality_predictions_match_labels(spark, sample):
    predictions_df = queries.quality_rules(spark, sample).filter("n_words >= 20")
    rows = collect_sorted_tuples(
        predictions_df.join(read_table(spark, sample, "labels"), "doc_id"),
        "quality",
        "kept",
    )
    confusion_matrix = Counter(rows)
    assert (
        confusion_matrix[1, True] >= 99 * confusion_matrix[1, False]
        and confusion_matrix[1, True] > 100
    )
    assert (
        confusion_matrix[0, False] >= 19 * confusion_matrix[0, True]
        and confusion_matrix[0, False] > 20
    )
