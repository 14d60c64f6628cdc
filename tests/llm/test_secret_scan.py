"""Test secret spans against a regex reference, and randomness checks on held-out keys and non-keys.

All credentials here are synthetic test data.
"""

import hashlib
import random
import re
from collections import Counter
from string import ascii_letters, ascii_uppercase, digits

import pytest

from lessontrail.llm import queries
from lessontrail.llm.randomness import (
    chi_squared_tail,
    infer_encoding,
    runs_p_value,
    serial_correlation_p_value,
)
from lessontrail.llm.secret_scan import compute_rejection_thresholds, scan_secrets
from tests.llm.support import (
    create_documents_df,
    create_df,
    ordered,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_base_spans(text):
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in spans]


def test_base_spans_match_regex_reference(spark):
    rng = random.Random(7)
    fragments = [
        "token=",
        "API_key': '",
        "toKen=",
        "Passwd = ",
        "AKIA",
        "0123456789ab",
        "9" * 12,
    ]
    fragments += ["x", " ", "😀", "\n"]
    rows = [(n, "".join(rng.choices(fragments, k=12))) for n in range(500)]
    rows += [rows[0], (None, "secret: abcdef"), (-1, None), (-2, "")]
    rows.append(
        (
            -3,
            f"{generate_text(1, 100_000)} "
            + "token=token = abcdefgh " * 2000
            + "f" * 50_000,
        )
    )
    results = scan_secrets(
        with_clashing_columns(create_documents_df(spark, rows))
    ).collect()
    assert ordered(
        (row.doc_id, [tuple(span) for span in row.spans if span.kind != "random"])
        for row in results
    ) == ordered((doc_id, reference_base_spans(text)) for doc_id, text in rows)


def test_report_lists_all_spans_and_hashes_base_spans(spark, tmp_path):
    text = f"😀 q7Zp0XvR3kLm9TbW2yHs8NcD token={'a1' * 12}"
    create_documents_df(spark, [(1, text)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    base_spans = "assign:27:57,hex:33:57"
    assert collect_sorted_tuples(queries.secret_scan(spark, tmp_path)) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"random:2:26,{base_spans}",
        )
    ]


def test_distinguishes_keys_from_other_long_tokens(spark):
    rng = random.Random(8)
    alphanumeric = ascii_letters + digits
    alphabets = [
        alphanumeric,
        alphanumeric + "+/",
        alphanumeric + "-_",
        ascii_uppercase + "234567",
        digits + "ABCDEF",
    ]
    keys = ["".join(rng.choices(a, k=n)) for a in alphabets for n in (24, 40, 64) * 40]
    keys += ["zz_fake_" + "".join(rng.choices(alphanumeric, k=32)) for _ in range(50)]
    words = "get user account balance request handler service config manager value index".split()
    non_keys = [ascii_letters + digits, "A1" * 20, "X" * 40, "1234567890" * 2]
    for _ in range(150):
        parts = rng.sample(words, 5)
        non_keys += [
            "".join(map(str.title, parts)),
            "/".join(parts),
            "_".join(parts),
            "".join(parts),
        ]
    rows = [(int(token in keys), f"see {token} here") for token in keys + non_keys]
    results = scan_secrets(create_documents_df(spark, rows)).collect()
    flagged_counts = Counter(row.doc_id for row in results if row.spans)
    assert flagged_counts[1] >= 0.95 * len(keys) and flagged_counts[0] <= 0.02 * len(
        non_keys
    )


def test_detects_keys_embedded_in_mixed_encoding_tokens(spark):
    # The keys and URLs are synthetic.
    key = "q7Zp0XvR3kLm9TbW2yHs8NcD5gJu1FaE"
    cases = [
        ("😀 https://example.com/v1/access-keys/", key, ""),
        ("https://example.com/v1/", f"{key[:12]}-{key[12:22]}_{key[22:]}", "/show"),
        ("backup-", f"{key[:12]}+{key[12:22]}/{key[22:]}", "_old"),
        ("files/configuration-of-the-service-", key, "/settings/of/the/service"),
    ]
    texts = [*map("".join, cases), "docs/getting-started-with-the-service/index"]
    texts.append(f"a-b/{hashlib.sha256(b'made up').hexdigest()}")
    spans_by_doc = dict(
        collect_sorted_tuples(
            scan_secrets(create_documents_df(spark, enumerate(texts)))
        )
    )
    for doc_id, (prefix, secret, _) in enumerate(cases):
        assert (
            spans_by_doc[doc_id].count(("random", len(prefix), len(prefix + secret)))
            == 1
        )
    assert spans_by_doc[4] == []
    assert [tuple(span) for span in spans_by_doc[5] if span.start >= 4] == [
        ("hex", 4, 68)
    ]


def test_rejection_thresholds_follow_benjamini_hochberg_per_stratum(spark):
    p_values = {"mixed": [0.00095, 0.0095, 0.3, 0.9], "clean": [0.0095, *[0.5] * 20]}
    rows = [
        (stratum, p, n)
        for stratum, values in p_values.items()
        for n, p in enumerate(values)
    ]
    tokens_df = create_df(
        spark, rows + [rows[4]] * 50, "stratum string, p_value double, hash long"
    )
    assert compute_rejection_thresholds(tokens_df, 0.05) == {"mixed": 40}


def test_randomness_p_values_and_encoding_inference():
    critical_values = {1: 3.841, 2: 5.991, 15: 24.996, 63: 82.529}
    for degrees_of_freedom, statistic in critical_values.items():
        assert chi_squared_tail(statistic, degrees_of_freedom) == pytest.approx(
            0.05, abs=1e-4
        )
    assert (
        max(runs_p_value([True, False] * 20), runs_p_value([True] * 20 + [False] * 20))
        < 1e-6
    )
    assert serial_correlation_p_value(list(range(40))) < 1e-6
    encodings = [
        infer_encoding(token).name
        for token in ("0af", "AZ27", "a9z", "abc", "a+B", "a_B")
    ]
    assert encodings == ["hex", "base32", "base36", "base62", "base64", "base64url"]
