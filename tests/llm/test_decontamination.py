"""Test greedy tiling against a brute-force reference, and contamination search against all-pairs tiling."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lessontrail.llm.decontamination import (
    find_contamination,
    remove_contaminated_documents,
)
from lessontrail.llm.tiling import find_greedy_tiles
from tests.llm.support import (
    create_documents_df,
    create_df,
    ordered,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_tiles(pattern, text, min_match):
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        best = (0, 0, 0)
        for p in range(len(pattern)):
            for t in range(len(text)):
                n = 0
                while (
                    p + n < len(pattern)
                    and t + n < len(text)
                    and pattern[p + n] == text[t + n]
                ):
                    n += 1
                if n > best[2]:
                    best = (p, t, n)
        p, t, n = best
        if n < min_match:
            return sorted(tiles)
        tiles.append(best)
        pattern[p : p + n], text[t : t + n] = ["marked"] * n, ["taken"] * n


@settings(max_examples=300, deadline=None, database=None)
@given(st.randoms(use_true_random=True), st.integers(1, 4), st.integers(1, 3))
def test_greedy_tiles_match_reference(rng, alphabet_size, min_match):
    pattern, text = (
        rng.choices(range(alphabet_size), k=rng.randint(0, 30)) for _ in range(2)
    )
    actual = find_greedy_tiles(
        np.array(pattern, np.int64), np.array(text, np.int64), min_match
    )
    assert actual == reference_tiles(pattern, text, min_match)


def test_contamination_search_matches_all_pairs_tiling(spark):
    rng = random.Random(5)
    boilerplate = "which of the following is true of".split()
    items = [
        boilerplate * (n % 2) + generate_text(n, rng.randint(3, 30)).split()
        for n in range(16)
    ]
    items.append(["la"] * 12)
    texts = []
    for i in range(80):
        item, words = rng.choice(items), []
        for part in range(rng.randint(1, 3)):
            start = rng.randrange(len(item) // 2 + 1)
            words += item[start : start + rng.randint(2, 14)] + [f"filler{i}x{part}"]
        texts.append(words)
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = reference_tiles(item, text, 4)
            lengths = [length for _, _, length in tiles]
            if tiles and (2 * sum(lengths) >= len(item) or max(lengths) >= 13):
                expected.append((doc_id, item_id, tiles))
    actual = find_contamination(
        create_documents_df(spark, enumerate(map(" ".join, texts))),
        create_df(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA),
    ).collect()
    assert len(expected) > 20
    assert (
        sorted((r.doc_id, r.item_id, list(map(tuple, r.tiles))) for r in actual)
        == expected
    )


def test_removes_reordered_passages_and_keeps_clean_edge_case_rows(spark):
    first, second, third = (generate_text(seed, 6) for seed in range(3))
    item = f"{first} {second} {third}"
    benchmark = [
        (1, item),
        (1, item),
        (None, "春眠不觉晓，处处闻啼鸟"),
        (2, None),
        (3, ""),
        (4, "yes"),
    ]
    contaminated = [
        (1, f"{third.upper()}! {generate_text(9)}\n{first}, and {second}."),
        *[(2, f"{generate_text(10, 100_000)} {item}")] * 2,
        (None, "他说春眠不觉晓处处闻啼鸟"),
    ]
    clean = [
        (3, None),
        (4, ""),
        (5, "yes"),
        (5, "yes"),
        (None, generate_text(11)),
        (1, first),
    ]
    documents = with_clashing_columns(create_documents_df(spark, contaminated + clean))
    result = remove_contaminated_documents(
        documents, create_df(spark, benchmark, ITEM_SCHEMA)
    )
    assert result.columns == documents.columns
    assert collect_sorted_tuples(result, "doc_id", "text") == ordered(clean)


def test_empty_benchmark_yields_no_contamination(spark):
    documents = create_documents_df(spark, [(1, generate_text(1))])
    assert find_contamination(documents, create_df(spark, [], ITEM_SCHEMA)).isEmpty()
