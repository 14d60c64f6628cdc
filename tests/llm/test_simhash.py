"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lessontrail.llm import queries
from lessontrail.llm.corpus import read_table
from lessontrail.llm.simhash import (
    covering_masks,
    fingerprint,
    find_near_duplicate_edges,
    drop_near_duplicates,
)
from tests.llm.support import (
    create_documents_df,
    create_df,
    ordered,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def are_near_duplicates(left, right):
    return ((left ^ right) & UINT64_MASK).bit_count() <= 3


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "ÉTÉ Two",
        "a b c",
        "a\xa0b\x1cc\vd e",
        "x y " * 50,
        generate_text(1, 70_000),
    ],
    ids=lambda text: repr(text[:12]),
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode()) & UINT64_MASK == reference_fingerprint(text)


def test_every_three_bit_flip_has_a_disjoint_mask():
    for available_bits in (-1, ~covering_masks(-1, 3)[0], 0b11111):
        masks = covering_masks(available_bits, 3)
        assert len(masks) == 15 and all(
            mask and not mask & ~available_bits for mask in masks
        )
        for positions in combinations(range(64), 3):
            flip_mask = sum(1 << bit for bit in positions)
            assert any(not mask & flip_mask for mask in masks)


def test_oversized_buckets_preserve_connected_components(spark):
    rng, fingerprints = random.Random(3), set()
    for centre in (0, rng.getrandbits(64)):
        for _ in range(200):
            flipped_bits = rng.sample(range(64), rng.randint(1, 6))
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    edges_df = find_near_duplicate_edges(
        create_df(spark, zip(fingerprints), "fingerprint long"),
        radius=3,
        bucket_size=16,
    )
    all_edges = [
        pair for pair in combinations(fingerprints, 2) if are_near_duplicates(*pair)
    ]
    assert reference_connected_components(
        fingerprints, collect_sorted_tuples(edges_df)
    ) == reference_connected_components(fingerprints, all_edges)


def test_sample_components_match_reference(spark, sample):
    documents = collect_sorted_tuples(
        read_table(spark, sample, "documents"), "doc_id", "text"
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in documents}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if are_near_duplicates(fingerprints[a], fingerprints[b])
    ]
    components = reference_connected_components(fingerprints, edges)
    result_df = queries.simhash_near_dedup(spark, sample)
    assert collect_sorted_tuples(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == ordered(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )


def test_deduplication_keeps_one_row_per_component(spark):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (2, generate_text(1).upper()),
        (None, generate_text(1)),
    ]
    rows += [
        (3, None),
        (4, ""),
        (None, generate_text(2)),
        (5, generate_text(3)),
        (5, generate_text(4)),
    ]
    documents_df = with_clashing_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == ordered(
        [rows[0], rows[4], *rows[6:]]
    )
