from opsgauge.llm import sql
from opsgauge.llm.quality import (
    BASE,
    RULE_BITS,
    STANDARD,
    STRICT,
    compute_rule_ablations,
    apply_policy,
    filter_by_policy,
    compute_quality_metrics,
)
from opsgauge.llm.queries import document_quality
from tests.llm.corpus import generate_text, table
from tests.support import (
    assert_matches_sql,
    collect_single_row,
    get_physical_plan,
    values,
)

# Synthetic texts, each paired with the quality rules it violates.
CASES = [
    (generate_text(0, 20), set()),
    (generate_text(1, 19), {"too_short"}),
    (None, {"too_short"}),
    ("", {"too_short"}),
    (" ".join([generate_text(2, 12)] * 2), {"repeated_passages"}),
    (generate_text(3, 40).replace(" ", "xxxxxxxxx "), {"odd_word_length"}),
    (generate_text(4, 40).replace(" ", "# "), {"many_symbols"}),
    (
        " ".join(map(str, range(1000, 1030))) + " " + generate_text(5, 40),
        {"few_letters"},
    ),
    (generate_text(6, 40).upper(), {"shouting"}),
    (
        generate_text(7, 40).replace(" ", " | "),
        {"one_word_dominates", "few_letters", "many_symbols"},
    ),
    (
        "\n".join(
            f"{generate_text(8, 5)}\n{generate_text(20 + n, 6)}" for n in range(5)
        ),
        {"repeated_lines"},
    ),
    ("\n".join(f"- {generate_text(30 + n, 12)}" for n in range(4)), {"only_bullets"}),
    ("\n".join(f"{generate_text(40 + n, 12)}.." for n in range(4)), {"many_ellipses"}),
    ("Stupid, worthless " + generate_text(9, 40), {"abusive"}),
    (generate_text(10, 40)[:-1], {"few_sentences"}),
    (generate_text(11, 100_001), {"too_long"}),
]


def cases(spark):
    return table(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(CASES)])


def test_each_rule_sets_its_own_failure_bit(spark):
    rows = values(compute_quality_metrics(cases(spark)), "doc_id", "failure_bits")
    assert [
        {name for name, bit in RULE_BITS.items() if bits & bit} for _, bits in rows
    ] == [failed_rules for _, failed_rules in CASES]


def test_metrics_match_manual_calculation(spark):
    texts = [
        (1, "a a a a a a a a a b\n \n \nxé $\t<😀>\nxé $\t<😀>\nxé $\t<😀> "),
        (2, "a " * 8),
    ]
    metrics_df = compute_quality_metrics(table(spark, texts).coalesce(1))
    actual = values(
        metrics_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == [(1, 16, 31, 9, 1, 9), (2, 8, 8, 0, 0, 0)]


def test_policies_and_ablations_need_only_persisted_metrics(spark, tmp_path):
    compute_quality_metrics(cases(spark)).write.parquet(str(tmp_path / "ledger"))
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))
    passing_ids = [
        values(apply_policy(metrics_df, policy).filter("kept"), "doc_id")
        for policy in (BASE, STANDARD, STRICT)
    ]
    assert passing_ids == [[0, *range(5, 16)], [0, 14, 15], [0]]
    ablations = {
        rule: stats for rule, *stats in values(compute_rule_ablations(metrics_df))
    }
    assert ablations.keys() == RULE_BITS.keys()
    assert ablations["many_symbols"] == [True, 2, 119, 1, 40]
    assert ablations["one_word_dominates"] == [True, 1, 79, 0, 0]
    assert ablations["too_long"] == [False, 1, 100_001, 1, 100_001]


def test_filter_preserves_all_columns_and_computes_metrics_once(spark):
    valid_row = (None, generate_text(0, 30), -1, "x", None)
    schema = "doc_id long, text string, n_words int, _spare string, measured int"
    docs = table(spark, [valid_row, valid_row, (2, None, 99, "y", 0)], schema)
    filtered_df = filter_by_policy(docs)
    assert filtered_df.columns == docs.columns and values(filtered_df) == [
        valid_row,
        valid_row,
    ]
    assert get_physical_plan(filtered_df).count(") ArrowEvalPython") == 1
    assert values(compute_quality_metrics(docs), "n_words") == [0, 30, 30]
    assert (
        values(filter_by_policy(table(spark, [])))
        == values(compute_rule_ablations(compute_quality_metrics(table(spark, []))))
        == []
    )


def test_sample_documents_match_reference_sql_and_labels(spark, sample_archive):
    result = document_quality(spark, sample_archive)
    assert_matches_sql(
        result.select(result.columns[:7]), sql.BASE_QUALITY_MEASUREMENTS, sample_archive
    )
    labelled_df = result.join(
        spark.read.parquet(f"{sample_archive}/labels.parquet"), "doc_id"
    )
    agreement_df = labelled_df.filter("toxic = 0 AND NOT base_failed").selectExpr(
        "avg(int(kept = (quality = 1))) AS agreement"
    )
    assert collect_single_row(agreement_df)["agreement"] > 0.98
