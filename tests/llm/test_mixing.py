import math
from collections import Counter, defaultdict

import pytest

from opsgauge.llm.mixing import Mixture, mix_sources, mixing_plan, named_weights
from opsgauge.llm.queries import source_mixture, standard_mixture
from tests.llm.corpus import table
from tests.support import get_physical_plan, values

SCHEMA = "doc_id long, text string, source string"


def test_excess_budget_from_capped_sources_is_redistributed(spark):
    # The 450-word budget is split 5:2:1:5:2. "B" and "b" are capped in round 1, "a" in round 2. The other two split 270.
    sizes = {"B": 10, "a": 80, "aa": 110, "b": 0, None: 100}
    rows = [
        (1000 * source_idx + n, "w", source)
        for source_idx, (source, size) in enumerate(sizes.items())
        for n in range(size)
    ]
    plan = mixing_plan(
        table(spark, [*rows, (-1, None, "b")], SCHEMA), standard_mixture()
    )
    totals = values(plan.groupBy("source", "source_size", "target").sum("copies"))
    assert totals == [
        (None, 100, 180.0, 180),
        ("B", 10, 20.0, 20),
        ("a", 80, 160.0, 160),
        ("aa", 110, 90.0, 90),
        ("b", 0, 0.0, 0),
    ]


def test_source_totals_are_within_one_document_of_target(
    spark, sample_archive, sample_documents, many_slices
):
    rows = source_mixture(spark, sample_archive).collect()
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    assert sum(docs[0].target for docs in by_source.values()) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    for docs in by_source.values():
        sampling_rate = docs[0].target / docs[0].source_size
        assert (
            {doc.copies for doc in docs}
            <= {math.floor(sampling_rate), math.ceil(sampling_rate)}
            <= {0, 1, 2}
        )
        assert abs(sum(doc.copies for doc in docs) - sampling_rate * len(docs)) < 1
        assert abs(sum(doc.taken for doc in docs) - docs[0].target) < max(
            doc.size for doc in docs
        )
    repartitioned_plan = mixing_plan(
        sample_documents.repartition(5), standard_mixture()
    )
    assert values(repartitioned_plan, "doc_id", "copies") == sorted(
        (row.doc_id, row.copies) for row in rows
    )


def test_mix_sources_preserves_all_columns_for_edge_case_rows(spark):
    long_text = "w " * 99_996
    rows = [
        (None, "a b", None, "mine"),
        (None, "a b", None, "mine"),
        (2, None, None, None),
        (3, "", None, "x"),
    ]
    rows += [(4, long_text, "kept", "y"), (5, "a b c", "unlisted", "z")]
    mixed_df = mix_sources(
        table(spark, rows, SCHEMA + ", copies string"),
        Mixture(named_weights({None: 1, "kept": 1}), 3),
    )
    assert get_physical_plan(mixed_df).count(") Exchange") == 2
    assert Counter(values(mixed_df)) == Counter(rows[:5] * 2)


def test_empty_input_returns_no_rows(spark):
    assert values(mixing_plan(table(spark, [], SCHEMA), standard_mixture())) == []
