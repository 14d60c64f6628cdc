"""Test license detection against a brute-force scan with no keyword prefilter or context window."""

import random
import re

from lessontrail.llm import queries
from lessontrail.llm.license_rules import RULES
from lessontrail.llm.license_scan import scan_licenses
from tests.llm.support import (
    create_documents_df,
    ordered,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Creative Commons Attribution-NonCommercial-ShareAlike": ["cc-by-nc-sa"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "GNU General Public License as published by the Free Software Foundation; either version 3 "
    "of the License, or (at your option) any later version.": ["gpl-3.0-or-later"],
    "https://www.apache.org/licenses/LICENSE-2.0": ["apache-2.0"],
    "Apache License, Version 2.0. Tous droits réservés.": [
        "apache-2.0",
        "all-rights-reserved",
    ],
    "GNU GPL v3": ["gpl-3.0"],
    "Submit license plates; cc bye; mit licenseé; éapache license": [],
}


def reference_scan(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    normalized, matches = " ".join(words), []
    for priority, rule in enumerate(RULES):
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized):
            start = normalized.count(" ", 0, match.start())
            matches.append((start, start + match[0].count(" ") + 1, priority))
    matches.sort()
    maximal = [
        m
        for m in matches
        if not any(o[0] <= m[0] and o[1] >= m[1] and o[:2] != m[:2] for o in matches)
    ]
    detections = [
        m
        for m in maximal
        if not any(o[0] < m[1] and o[1] > m[0] and o[2] < m[2] for o in maximal)
    ]
    return len(words), [m for m in matches if RULES[m[2]].is_base], detections


def example(pattern, rng):
    """Generate a random string that matches a rule's pattern."""
    pattern = re.sub(r"\[a-z\]\+", "word", pattern)
    pattern = re.sub(r"\[(\w+)\]", lambda match: rng.choice(match[1]), pattern)
    pattern = re.sub(r"([\w ])\?", lambda match: rng.choice([match[1], ""]), pattern)
    group = re.compile(r"\(\?:([^()]*)\)(\?|\{0,\d+\})?")
    while group.search(pattern):
        pattern = group.sub(
            lambda g: rng.choice(g[1].split("|") + [""] * bool(g[2])), pattern
        )
    return rng.choice(pattern.split("|"))


def test_every_rule_match_contains_its_keyword():
    rng = random.Random(5)
    assert len(RULES) > 200
    for rule in RULES * 20:
        text = example(rule.pattern, rng)
        assert re.fullmatch(rule.pattern, text) and rule.keyword in text.split(
            " "
        ), rule


def test_common_notices_get_most_specific_label(spark):
    result = scan_licenses(create_documents_df(spark, enumerate(NOTICES)))
    assert collect_sorted_tuples(result, "doc_id", "detections.label") == ordered(
        enumerate(NOTICES.values())
    )


def test_detections_match_reference_scan(spark):
    rng = random.Random(6)
    phrases = [example(rule.pattern, rng) for rule in RULES]
    fillers = [*NOTICES, "license", "mit", "2.0", "GNU", "cc by", "K", "apache"]
    texts = [
        "-\n".join([phrase, *rng.choices(fillers, k=4), phrase.title()])
        for phrase in phrases
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "CC BY"), (-1, None), (-2, "")]
    actual = scan_licenses(
        with_clashing_columns(create_documents_df(spark, rows))
    ).collect()
    assert ordered(
        (
            row.doc_id,
            row.n_words,
            [m[:3] for m in row.base],
            [m[:3] for m in row.detections],
        )
        for row in actual
    ) == ordered((doc_id, *reference_scan(text)) for doc_id, text in rows)


def test_scans_long_text_with_many_notices(spark):
    result = scan_licenses(
        create_documents_df(
            spark, [(1, generate_text(1, 100_000) + " CC BY-SA" * 20_000)]
        )
    )
    counts = result.selectExpr(
        "n_words", "size(base)", "size(detections)", "array_max(base.start)"
    )
    assert collect_sorted_tuples(counts) == [(160_000, 20_000, 20_000, 159_997)]


def test_report_keeps_base_labels_suppressed_by_longer_match(spark, tmp_path):
    rows = [(1, "é CC_BY-NC, and the MIT\nlicense"), (2, None)]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_tuples(queries.license_scan(spark, tmp_path)) == [
        (1, 8, 2, 1, 6, "cc-by,mit", "cc-by,cc-by-nc,mit", 0.9, "cc-by-nc,mit"),
        (2, 0, 0, None, None, "", "", 0.0, ""),
    ]
