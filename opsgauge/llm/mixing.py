"""Mix sources according to target weights using systematic sampling.

Within each source, documents are assigned consecutive intervals whose length is their expected number of copies.
The intervals are shifted by a single random offset, and a document is sampled once per integer in its interval
(Madow, "On the theory of systematic sampling, II", 1949). Documents are sorted by size, so each source deviates from
its target by less than the size of its largest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgauge.llm.documents import (
    WORD_PATTERN,
    document_key,
    replicate_rows,
    text_or_empty,
)
from opsgauge.operators.ordered import RANK, with_row_number
from opsgauge.session import materialize

# Use decimals for exact sums, so each document's interval ends exactly where the next one starts.
_COPIES_TYPE = "decimal(20,15)"
_OFFSET_STEPS = 10**9


@dataclass(frozen=True)
class Mixture:
    """Configuration for weighted sampling of sources.

    ``weight`` is an expression over ``source``, ``source_size`` and ``rank_no`` (the source's rank by name).

    A total of ``budget`` times the corpus word count is allocated to the sources by weight. Each source is capped
    at ``max_epochs`` times its own word count, and the excess is redistributed to the others.
    """

    weight: Column
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    matches = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*matches, F.lit(float(default)))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    return F.lit([float(weight) for weight in weights])[
        (F.col(RANK) - 1) % len(weights)
    ]


def mixing_plan(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute how many copies of each input row to sample.

    Returns ``doc_id``, ``source``, ``size`` (in words), ``source_size``, the source's ``target`` and ``copies``.

    A null source is treated as a separate source. Null and empty texts have size 0 and are sampled normally; a
    source with no words gets no copies. Duplicate rows and null ids are all counted. Ties on size are broken by a
    seeded hash, so results are deterministic regardless of partitioning. Other columns are ignored, and empty input
    returns no rows.
    """
    plan = _build_mixing_plan(docs, mixture)
    return plan.select(
        F.col("doc.id").alias("doc_id"),
        "source",
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Replicate each row according to ``mixing_plan``, preserving all columns, including ``doc_id``."""
    aggregations = F.sum("copies").alias("copies"), (F.count("*") > 1).alias(
        "ambiguous"
    )
    return replicate_rows(
        docs,
        _key(),
        _build_mixing_plan(docs, mixture).groupBy("doc").agg(*aggregations),
    )


def _key() -> Column:
    return document_key(content=("text", "source"))


def _build_mixing_plan(docs: DataFrame, mixture: Mixture) -> DataFrame:
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = materialize(
        docs.select(_key().alias("doc"), "source", word_count.alias("size"))
    )
    # Number all rows with one range-partitioned sort, so even the largest source is spread over many tasks.
    ranked_docs = with_row_number(
        doc_sizes, ["source", "size", F.xxhash64(F.lit(mixture.seed), "doc"), "doc"]
    )
    sources = ranked_docs.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min(RANK).alias("first")
    )
    targets = _with_targets(sources, mixture).select(
        F.col("source").alias("name"), "source_size", "first", "target"
    )
    docs_with_targets = ranked_docs.join(
        targets, F.col("source").eqNullSafe(F.col("name"))
    )

    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        _COPIES_TYPE
    )
    offset = (
        F.pmod(F.xxhash64(F.lit(mixture.seed), "source"), F.lit(_OFFSET_STEPS))
        / _OFFSET_STEPS
    ).cast(_COPIES_TYPE)
    # Expected copies are constant within a source, so the cumulative sum reduces to a multiplication.
    start = (
        offset + (F.col(RANK) - F.col("first")).cast("decimal(14,0)") * expected_copies
    )
    return docs_with_targets.withColumn(
        "copies", (F.floor(start + expected_copies) - F.floor(start)).cast("long")
    )


def _with_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    ranked = with_row_number(sources, [F.col("source").asc_nulls_last()])
    weighted = materialize(
        ranked.withColumn(
            "weight", F.greatest(mixture.weight.cast("double"), F.lit(0.0))
        )
    )
    size = F.col("source_size")
    weight = F.col("weight")
    max_words = size * float(mixture.max_epochs)
    rate = 0.0
    while True:
        is_capped = max_words <= weight * rate
        remaining = (
            F.sum(size) * float(mixture.budget)
            - F.sum(F.when(is_capped, size).otherwise(0)) * mixture.max_epochs
        )
        next_rate = weighted.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return weighted.withColumn("target", F.least(max_words, weight * rate))
        rate = next_rate
