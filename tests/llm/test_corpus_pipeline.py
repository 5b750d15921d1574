import corpus_pipeline
from opsgauge.session import materialize
from tests.llm.corpus import generate_text, table
from tests.support import values

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, copies string"
)


def test_each_stage_transforms_corpus_with_edge_case_rows(spark):
    first = generate_text(1, 60)
    second = generate_text(2, 60)
    footer = generate_text(3, 8)
    long_text = generate_text(4, 30_000)
    texts = [
        (None, generate_text(5, 60)),
        (1, f"{first}\n{footer}"),
        (2, f"{second}\n{footer}"),
        (3, first),
        (4, long_text),
        (4, long_text),
        (5, long_text + " more."),
        (6, None),
        (7, ""),
        (8, generate_text(6, 60).upper()),
    ]
    docs = table(
        spark,
        [
            (doc_id, text, None, "big" if doc_id == 4 else None, None, "mine")
            for doc_id, text in texts
        ],
        SCHEMA,
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1] if results else docs, "")))
    filtered_df, line_deduped_df, near_deduped_df, mixed_df, tokens_df = results

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert values(filtered_df, "doc_id") == [None, 1, 2, 3, 4, 4, 5]
    assert values(line_deduped_df, "doc_id") == [None, 1, 2, 4, 4, 5]
    assert values(
        line_deduped_df.filter("doc_id = 2"), "text", "n_chars", "copies"
    ) == [(second, len(second), "mine")]
    assert values(near_deduped_df, "doc_id") == [None, 1, 2, 4]
    assert values(mixed_df, "doc_id") in (
        [None, None, 1, 1, 2, 2, 4],
        [None, None, 1, 1, 2, 2, 4, 4],
    )
    assert values(tokens_df, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id in values(mixed_df, "doc_id")
    ]


def test_short_footer_is_kept_only_in_first_document(spark):
    texts = [f"{generate_text(n, 8)}\nAll rights reserved." for n in range(5)]
    result = corpus_pipeline.deduplicate_lines(
        spark, table(spark, list(enumerate(texts))), ""
    )
    assert values(result, "doc_id", "text") == [
        (0, texts[0]),
        *((n, generate_text(n, 8)) for n in range(1, 5)),
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "n_tokens", "token_ids", "round_trip"]
        and values(result) == []
    )
