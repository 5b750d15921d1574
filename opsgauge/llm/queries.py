"""Queries that run each corpus operator with its production settings on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html) and ``embeddings``
(vec_id, embedding). Where an operator's output is large, the query returns a digest of it.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsgauge.llm import (
    language,
    line_runs,
    mixing,
    neighbours,
    pieces,
    privacy,
    quality,
    simhash,
    substrings,
    warc,
)
from opsgauge.llm.documents import text_or_empty
from opsgauge.session import scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SOURCE_WEIGHTS = (5, 2, 1)


def standard_mixture() -> mixing.Mixture:
    """Return a mixture with a budget of 1.5 times the corpus size and at most two epochs per source."""
    return mixing.Mixture(
        mixing.cyclic_weights(SOURCE_WEIGHTS), budget=1.5, max_epochs=2
    )


def piece_round_trip(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``token_ids`` and whether they decode to its text (``round_trip``)."""
    model = pieces.load_piece_model(docs.sparkSession, PIECE_MODEL)
    return pieces.tokenize(docs.select("doc_id", "text"), model).drop("text")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token ids with a round-trip decoding check."""
    return piece_round_trip(_read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. The 20% ``held_out`` split is excluded from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _read_table(spark, folder, "documents").select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    model = language.train_language_model(docs.filter("NOT held_out"))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics with its results under the base and standard policies."""
    metrics = quality.apply_policy(
        quality.compute_quality_metrics(_read_table(spark, folder, "documents")),
        quality.STANDARD,
    )
    metrics = metrics.withColumn(
        "base_failed", ~quality.BASE.keeps(F.col("failure_bits"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return metrics.select(
        *leading_cols, *(name for name in metrics.columns if name not in leading_cols)
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document's text."""
    return line_runs.drop_repeated_lines(
        _read_table(spark, folder, "documents").select("doc_id", "text")
    )


def simhash_near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        _read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def deduplicated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 200-byte substrings repeated in the corpus and return per-document counts and a digest of the result."""
    cleaned = substrings.remove_repeated_substrings(
        _read_table(spark, folder, "documents").select("doc_id", "text"), length=200
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives and return a summary of each record read back."""
    files = warc.write_archives(
        _read_table(spark, folder, "pages"),
        scratch_folder(spark, "warc"),
        datetime.now(UTC),
    )
    is_response = F.col("record_type") == "response"
    content_length = F.regexp_extract(
        "http_headers", r"Content-Length: (\d+)", 1
    ).try_cast("long")
    return warc.scan_files(files).select(
        warc.extract_page_id("record_id").alias("page_id"),
        F.when(is_response, F.length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        F.when(is_response, F.sha1("payload"))
        .otherwise(F.col("payload_digest"))
        .alias("payload_digest"),
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
        "damage",
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mixture."""
    plan = mixing.mixing_plan(
        _read_table(spark, folder, "documents"), standard_mixture()
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose ``vec_id`` is a multiple of 20."""
    vectors = _read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document's PII: counts by type, all spans as text, and digests of entity spans and clean text."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    entities = F.filter("spans", lambda span: span["kind"] != privacy.TERM)
    return privacy.sanitise(
        _read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(count_spans(entity_type.name) for entity_type in privacy.ENTITY_TYPES),
        F.sha2(format_spans(entities), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.sha2(text_or_empty("clean_text"), 256).alias("clean_sha256"),
    )


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
