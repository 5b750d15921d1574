import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from opsgauge.llm.difference_cover import COVERS, SuffixSorter
from opsgauge.llm.queries import deduplicated_substrings
from opsgauge.llm.substrings import remove_repeated_substrings
from tests.llm.corpus import generate_text, table
from tests.support import values


def brute_force_deduplicate_substrings(texts, length):
    """Yield the removed byte spans and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[offset : offset + length]
        for data in encoded_texts
        for offset in range(len(data) - length + 1)
    )
    for data in encoded_texts:
        duplicate_mask = bytearray(b"." * len(data))
        for offset in range(len(data) - length + 1):
            if counts[data[offset : offset + length]] > 1:
                duplicate_mask[offset : offset + length] = b"x" * length
        kept_bytes = b"".join(
            data[slice(*run.span())] for run in re.finditer(rb"\.+", duplicate_mask)
        )
        yield [run.span() for run in re.finditer(b"x+", duplicate_mask)], kept_bytes


def assert_matches_brute_force(docs, length, **options):
    rows = remove_repeated_substrings(docs, length, **options).collect()
    assert len(rows) == docs.count()
    for row, expected in zip(
        rows,
        brute_force_deduplicate_substrings([row.text for row in rows], length),
        strict=True,
    ):
        assert (
            [tuple(span) for span in row.removed_spans],
            bytes(row.kept_bytes),
        ) == expected, row.doc_id


@pytest.mark.parametrize("period", COVERS)
def test_difference_cover_generates_every_residue(period):
    assert {(a - b) % period for a in COVERS[period] for b in COVERS[period]} == set(
        range(period)
    )


@pytest.mark.parametrize("depth", [1, 5, 13, 50, 127, 200])
def test_concatenated_buckets_form_suffix_array(depth):
    rng = random.Random(depth)
    blocks = [bytes(rng.choices(b"\x00a\xff", k=size)) for size in (3, 70, 150)] + [
        b"\x00" * 90
    ]
    data = b"".join(rng.choices(blocks, k=60))
    starts = np.arange(len(data) - depth + 1)
    buckets = list(
        SuffixSorter(np.frombuffer(data, np.uint8), depth).buckets(
            starts, bucket_size=256
        )
    )
    suffix_order, differs_from_previous = map(
        np.concatenate, zip(*buckets, strict=True)
    )
    prefixes = [data[offset : offset + depth] for offset in suffix_order]
    assert (
        len(buckets) > 1
        and sorted(suffix_order) == list(starts)
        and prefixes == sorted(prefixes)
    )
    assert list(differs_from_previous) == [
        a != b for a, b in zip([None, *prefixes], prefixes, strict=False)
    ]


def test_length_boundary_and_edge_case_rows_match_brute_force(spark):
    at_threshold = generate_text(1, 99).encode()[:200].decode()
    below_threshold = "s" * 199
    split_text = generate_text(2, 40)
    repeated_text = generate_text(3, 50)
    texts = [
        None,
        "",
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"({below_threshold})",
        f"/{below_threshold}/",
        split_text,
        split_text[:150],
        split_text[150:],
        "a" * 200,
        "b" * 201,
        "xyz" * 5000,
        f"é{repeated_text}é",
        f"©{repeated_text}è",
        generate_text(4, 30_000) + generate_text(4, 100),
    ]
    rows = [(doc_id or None, text, "mine") for doc_id, text in enumerate(texts)] + [
        (None, generate_text(5, 50), None)
    ] * 2
    assert_matches_brute_force(
        table(spark, rows, "doc_id long, text string, kept_bytes string").repartition(
            3
        ),
        200,
    )


def test_skewed_anchors_are_split_without_missing_duplicates(spark):
    rng = random.Random(2)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 40)))

    phrases = "the common phrase", "another one, longer than twenty"
    texts = [
        generate_noise() + rng.choice(phrases) + generate_noise() for _ in range(300)
    ]
    assert_matches_brute_force(
        table(spark, list(enumerate(texts))).repartition(3), 20, max_variants=3
    )


def test_sample_documents_match_brute_force(spark, tiny_archive):
    ids, texts = zip(
        *values(
            spark.read.parquet(f"{tiny_archive}/documents.parquet"), "doc_id", "text"
        ),
        strict=True,
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            ids, texts, brute_force_deduplicate_substrings(texts, 200), strict=True
        )
    ]
    assert values(deduplicated_substrings(spark, tiny_archive)) == expected


def test_empty_input_returns_no_rows(spark):
    assert values(remove_repeated_substrings(table(spark, []))) == []
