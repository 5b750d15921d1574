"""Corpus pipeline: quality filtering, line and document deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve their input columns, including extra ones, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsgauge.llm import line_runs, mixing, quality, queries, simhash
from opsgauge.llm.documents import WORD_PATTERN, unused_column_name, text_or_empty
from opsgauge.session import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the standard quality policy, including null or empty text. Duplicates get the same result."""
    return quality.filter_by_policy(docs, quality.STANDARD)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences, keeping the first occurrence, and drop documents left with no words.

    ``n_chars`` is recomputed if present. Documents that had no words to begin with are kept, as are duplicate rows.
    """
    had_words_col = unused_column_name(docs)
    has_words = text_or_empty().rlike(WORD_PATTERN)
    deduped = line_runs.drop_repeated_lines(
        docs.withColumn(had_words_col, has_words), report=False
    )
    result = deduped.filter(has_words | ~F.col(had_words_col)).drop(had_words_col)
    return (
        result.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else result
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster. Documents with no words form one cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times using the standard mixture. Null is treated as a separate source."""
    return mixing.mix_sources(docs, queries.standard_mixture())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece token IDs and verify them by decoding. Null text yields null IDs."""
    return queries.piece_round_trip(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
