"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from opsgauge.llm.privacy import Sanitiser, disclosing_terms, entity_spans, sanitise
from opsgauge.llm.queries import personal_data
from tests.llm.corpus import table
from tests.support import values

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

CORPUS = [
    "Write to Zyxwell at zw@post.example today",
    "Ask 😀 zyxwell: zw@post.example, the office in Harbrook",
    "zw@post.example is the address of the office in Harbrook",
    "Oneoff appears beside 10.0.0.1 in a copied text",
    "Oneoff appears beside 10.0.0.1 in a copied text",
    *["Write to the office in the harbours today, or ask at the address of it"] * 20,
]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def find_reference_spans(text):
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_entity_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.cd",
        "x_",
        "@",
        ".",
        " ",
        "-",
        "+",
        "1",
        "0",
        "😀",
        "é\n",
        "1.2.3.4",
        "256",
        "000000000007.8.9.10",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (555) 010-0199",
        "+44 20 7946 0958",
        "(",
        "9" * 12,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(3000)]
    for row in (
        table(spark, list(enumerate(texts)))
        .withColumn("spans", entity_spans(F.col("text")))
        .collect()
    ):
        assert [
            (span.kind, span.start, span.end) for span in row.spans
        ] == find_reference_spans(row.text), row.text


def test_disclosure_score_matches_manual_calculation(spark):
    # "ada" is in 4 of 16 documents, including both with the email address: log(2 * 16 / (2 * 4)) / log(16 / 2) = 2 / 3.
    texts = ["ada a@b.cd one", "two A@B.CD Ada", "ada", "ada", *["one two"] * 12]
    sanitiser = Sanitiser(threshold=0.6, generalise=lambda term: F.lit("word"))
    terms = disclosing_terms(table(spark, list(enumerate(texts))), sanitiser)
    assert values(terms.withColumn("disclosure", F.round("disclosure", 4))) == [
        ("ada", 0.6667, "word")
    ]


def test_name_far_from_email_is_redacted(spark):
    filler = "the usual words " * 200
    texts = [
        f"Dear Zyxwell, {filler}{topic} {filler}zw@post.example"
        for topic in ("rent", "tax", "roof")
    ]
    docs = table(spark, list(enumerate([*texts, *["Dear all, the usual words"] * 20])))
    expected = [
        text.replace("Zyxwell", "[REDACTED]").replace("zw@post.example", "[EMAIL]")
        for text in texts
    ]
    assert values(
        sanitise(docs).filter("size(spans) > 0"), "doc_id", "clean_text"
    ) == list(enumerate(expected))


def test_cooccurrence_counts_name_near_far_from_or_inside_email(spark):
    email = "zyxwell@post.example"
    texts = [
        f"Zyxwell {email}",
        f"the Zyxwell {email}",
        f"Zyxwell {'the ' * 99}{email}",
        email,
        *["the"] * 20,
    ]
    assert values(disclosing_terms(table(spark, list(enumerate(texts))))) == [
        ("zyxwell", 1.0, "[REDACTED]")
    ]


def test_duplicate_texts_neither_suppress_nor_create_disclosures(spark):
    texts = [f"Zyxwell {topic} zw@post.example" for topic in ("rent", "tax", "roof")]
    texts += [texts[0]] * 100 + ["Oneoff 10.0.0.1"] * 100 + ["plain words"] * 200
    assert values(disclosing_terms(table(spark, list(enumerate(texts))))) == [
        ("zyxwell", 1.0, "[REDACTED]")
    ]


def test_duplicating_all_rows_does_not_change_disclosure_scores(spark):
    rows = list(
        enumerate(["ada a@b.cd one", "two A@B.CD Ada", "ada", "ada", *["one two"] * 12])
    )
    terms = disclosing_terms(table(spark, rows * 3), Sanitiser(threshold=0.6))
    assert values(
        terms.select("term", F.round("disclosure", 4).alias("disclosure"))
    ) == [("ada", 0.6667)]


def test_disclosing_terms_are_generalised_or_redacted_with_edge_case_rows(spark):
    long_runs = "x" * 200_000 + " @ " + "1 " * 50_000 + "+ " + "2" * 100_000 + "."
    many_ips_text = "".join(f"é 10.1.{n % 200}.{n // 200} " for n in range(1000))
    edge_case_rows = [
        (None, None),
        (30, ""),
        (31, long_runs),
        (32, many_ips_text),
        *[(33, "+1 555 010 0199@a.bc")] * 2,
    ]
    docs = table(spark, [*enumerate(CORPUS), *edge_case_rows]).withColumn(
        "spans", F.lit("mine")
    )
    rows = sanitise(docs).orderBy("doc_id").collect()
    assert [row.clean_text for row in rows] == [
        None,
        "Write to [REDACTED] at [EMAIL] today",
        "Ask 😀 [REDACTED]: [EMAIL], the office in harb*",
        "[EMAIL] is the address of the office in harb*",
        *["Oneoff appears beside [IP] in a copied text"] * 2,
        *CORPUS[5:],
        *["", long_runs, "é [IP] " * 1000, "[PHONE]", "[PHONE]"],
    ]
    assert [tuple(span) for span in rows[2].spans][:2] == [
        (6, 13, "term", "[REDACTED]"),
        (15, 30, "email", "[EMAIL]"),
    ]


def test_sample_documents_match_reference_patterns(
    spark, sample_archive, sample_documents
):
    texts = dict(values(sample_documents, "doc_id", "text"))
    rows = personal_data(spark, sample_archive).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("term")
            )
            == serialized_spans
        )


def test_empty_input_returns_no_rows(spark):
    assert values(sanitise(table(spark, []))) == []
