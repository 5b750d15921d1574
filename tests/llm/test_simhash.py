import random
from itertools import combinations

import pytest
import xxhash

from opsgauge.llm.queries import simhash_near_duplicate_documents
from opsgauge.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    hamming_links,
    near_duplicate_groups,
)
from tests.llm.corpus import generate_text, table, split_words
from tests.support import values


def compute_reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[n : n + 3]), 42)
        for n in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_every_bit_combination_within_radius_is_disjoint_from_some_mask(radius):
    masks = covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for bits in combinations(range(64), radius):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(1)
    base_fingerprint = -rng.getrandbits(63)
    nodes = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(40), rng.randint(2, 5)))
        for _ in range(500)
    }
    edges = values(
        hamming_links(
            table(spark, [(node,) for node in nodes], "fingerprint long"),
            2,
            max_bucket=8,
        )
    )
    expected = find_connected_components(
        nodes, [pair for pair in combinations(nodes, 2) if hamming_distance(*pair) <= 2]
    )
    assert find_connected_components(nodes, edges) == expected
    assert 1 < len(set(expected.values())) < len(nodes)


def test_sample_documents_match_brute_force(spark, tiny_archive):
    docs = spark.read.parquet(f"{tiny_archive}/documents.parquet")
    fingerprints = {
        doc_id: compute_reference_fingerprint(text)
        for doc_id, text in values(docs, "doc_id", "text")
    }
    components = find_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
        ],
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", min(components[doc_id]))
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert values(simhash_near_duplicate_documents(spark, tiny_archive)) == expected


def test_groups_edge_case_rows_and_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 20_000)
    texts = [
        (None, "alone"),
        (None, "one  TWO"),
        (1, None),
        (2, " \n"),
        (3, "One\ttwo"),
        (4, "É"),
        (5, "é"),
        (6, long_text),
        (6, long_text),
        (7, long_text + " more"),
    ]
    docs = table(
        spark,
        [(*row, "mine") for row in texts],
        "doc_id long, text string, fingerprint string",
    )
    actual = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in near_duplicate_groups(docs).collect()
    ]
    group_ids = [None, 3, 1, 1, 3, 4, 5, 6, 6, 6]
    expected = [
        (doc_id, compute_reference_fingerprint(text), group_id)
        for (doc_id, text), group_id in zip(texts, group_ids, strict=True)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert values(drop_near_duplicates(docs)) == [
        (*texts[idx], "mine") for idx in (0, 2, 4, 5, 6, 7)
    ]


def test_empty_input_returns_no_rows(spark):
    assert values(near_duplicate_groups(table(spark, []))) == []
