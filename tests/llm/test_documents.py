from opsgauge.llm.documents import document_key, replicate_rows
from tests.llm.corpus import table
from tests.support import get_physical_plan, values


def repeat_documents(docs, copies_expr):
    key_counts = docs.groupBy(document_key().alias("doc")).count()
    return replicate_rows(
        docs,
        document_key(),
        key_counts.selectExpr(
            "doc", f"{copies_expr} AS copies", "count > 1 AS ambiguous"
        ),
    )


def test_rows_with_unique_keys_are_replicated_without_sort(spark):
    result = repeat_documents(table(spark, [(0, "a"), (1, None), (2, "c")]), "doc.id")
    assert "Sort" not in get_physical_plan(result)
    assert values(result) == [(1, None), (2, "c"), (2, "c")]


def test_identical_rows_are_deduplicated_before_shuffle(spark):
    result = repeat_documents(table(spark, [(1, "a"), *[(None, "b")] * 5000]), "1")
    assert "row_number(), 1, Partial" in get_physical_plan(result)
    assert values(result) == [(None, "b"), (1, "a")]
