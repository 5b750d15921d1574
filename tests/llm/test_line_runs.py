import random
from itertools import pairwise
from os.path import commonprefix

from opsgauge.llm.line_runs import drop_repeated_lines, repeated_line_runs
from opsgauge.llm.suffix_array import suffix_array
from tests.llm.corpus import generate_text, table
from tests.support import values


def brute_force_deduplicate_lines(texts, min_lines, min_chars):
    """Return (deduplicated text, removed line count, longest repeated run length) for each text, in corpus order."""
    doc_lines = [text.split("\n") for text in texts]
    nonblank_lines = [
        [(line_no, line) for line_no, line in enumerate(lines) if line.strip()]
        for lines in doc_lines
    ]
    suffixes = [
        (doc_idx, start, [line for _, line in doc[start:]])
        for doc_idx, doc in enumerate(nonblank_lines)
        for start in range(len(doc))
    ]
    removed_lines = [set() for _ in texts]
    longest_runs = [0] * len(texts)
    for suffix_idx, (doc_idx, start, suffix) in enumerate(suffixes):
        for other_idx, (_, _, other_suffix) in enumerate(suffixes):
            run = (
                commonprefix([suffix, other_suffix]) if other_idx != suffix_idx else []
            )
            longest_runs[doc_idx] = max(longest_runs[doc_idx], len(run))
            if other_idx < suffix_idx and (
                len(run) >= min_lines or sum(map(len, run)) >= min_chars
            ):
                removed_lines[doc_idx] |= {
                    line_no
                    for line_no, _ in nonblank_lines[doc_idx][start : start + len(run)]
                }
    deduped_texts = [
        "\n".join(
            line
            for line_no, line in enumerate(lines)
            if line_no not in removed_lines[doc_idx]
        )
        for doc_idx, lines in enumerate(doc_lines)
    ]
    return list(zip(deduped_texts, map(len, removed_lines), longest_runs, strict=True))


def test_suffix_array_and_lcp_match_naive_sort(spark):
    sequences = ["banana", "banana", "a" * 19, "ab" * 10 + "c", "ab" * 10 + "d", "n"]
    suffixes = {
        100 * n + offset: text[offset:]
        for n, text in enumerate(sequences)
        for offset in range(len(text))
    }
    rows = [
        (position, list(suffix[:4].encode()), len(suffix))
        for position, suffix in suffixes.items()
    ]
    ranks_df, suffix_array_df = suffix_array(
        table(spark, rows, "position long, prefix array<long>, remaining int"), width=4
    )

    sorted_suffixes = sorted(suffixes.values())
    assert values(ranks_df) == [
        (position, sorted_suffixes.index(suffix))
        for position, suffix in suffixes.items()
    ]
    lcp_lengths = [
        len(commonprefix(pair))
        for pair in pairwise(["", *dict.fromkeys(sorted_suffixes), ""])
    ]
    assert [
        row[1:] for row in values(suffix_array_df, "rank", "lcp", "next_lcp")
    ] == list(pairwise(lcp_lengths))


def test_line_deduplication_matches_brute_force_with_edge_case_rows(spark, many_slices):
    rng = random.Random(3)
    shared_lines = [
        "a",
        "b",
        "c",
        "dd",
        "",
        "  ",
        "a line of 19 chars.",
        "this line has over thirty characters",
    ]
    texts = [
        "\n".join(
            rng.choice([*shared_lines, f"own {doc_idx} {line_no}"])
            for line_no in range(rng.randint(1, 9))
        )
        for doc_idx in range(60)
    ]
    texts += [
        "",
        texts[5],
        "\n".join(generate_text(n, 8) for n in range(300)) + "\n" + shared_lines[-1],
    ]
    rows = [(doc_id or None, text, "mine", 7) for doc_id, text in enumerate(texts)]
    schema = "doc_id long, text string, doc string, n_removed_lines int"
    docs = table(spark, [*rows, rows[9], (99, None, None, 7)], schema)
    result = drop_repeated_lines(docs.repartition(3), min_lines=3, min_chars=21)

    expected = [
        (doc_id or None, *row)
        for doc_id, row in enumerate(brute_force_deduplicate_lines(texts, 3, 21))
    ]
    expected = [*expected[:10], *expected[9:], (99, None, 0, 0)]
    assert (
        values(result, "doc_id", "text", "n_removed_lines", "longest_repeat")
        == expected
    )
    assert result.columns == [*docs.columns, "longest_repeat"]


def test_removes_duplicate_lines_regardless_of_length_or_frequency(spark, many_slices):
    texts = [f"{generate_text(n, 8)}\nAll rights reserved." for n in range(40)] + [
        "Yes.\nx\n\nx",
        "own\n\nYes.",
    ]
    result = drop_repeated_lines(table(spark, list(enumerate(texts))))
    expected = [
        texts[0],
        *(generate_text(n, 8) for n in range(1, 40)),
        "Yes.\nx\n",
        "own\n",
    ]
    assert values(result, "doc_id", "text") == list(enumerate(expected))


def test_maximal_runs_are_listed_once_per_occurrence(spark):
    docs = table(spark, [(1, "x\na\nb\n\nc\ny"), (2, "a\nb\nc\nd"), (3, "c\nd")])
    assert values(repeated_line_runs(docs)) == [
        (1, 1, 3),
        (2, 0, 3),
        (2, 2, 2),
        (3, 0, 2),
    ]
