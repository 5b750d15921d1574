"""Document quality metrics and rule-based filtering.

Texts are scanned once to compute each document's measurements and a bitmask of failed rules. A policy is a mask
over those bits, so policies and per-rule ablations can be evaluated from stored metrics without rereading the
texts. Most thresholds follow Rae et al., "Scaling language models" (2021), and Raffel et al. (2020).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgauge.llm.batches import dense_ranks, split_words, text_udf
from opsgauge.llm.documents import unused_column_name, with_struct_fields

WINDOW_WORDS = 8

# Common insults in English, French, German and Spanish, in lower case.
ABUSIVE_WORDS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "disgusting",
    "dumb",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "losers",
    "moron",
    "morons",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "vermin",
    "worthless",
    "abruti",
    "connard",
    "crétin",
    "débile",
    "imbécile",
    "minable",
    "ordure",
    "salaud",
    "stupide",
    "abschaum",
    "arschloch",
    "blöd",
    "depp",
    "dumm",
    "dummkopf",
    "erbärmlich",
    "trottel",
    "versager",
    "wertlos",
    "basura",
    "cabrón",
    "escoria",
    "estúpido",
    "gilipollas",
    "idiota",
    "imbécil",
    "inútil",
    "patético",
    "tonto",
)

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_letter_words",
    "n_upper_words",
    "n_abusive_words",
    "n_top_word",
    "n_repeat_words",
    "n_lines",
    "line_chars",
    "n_dup_lines",
    "dup_line_chars",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "n_sentence_lines",
)

_BATCH_BYTES = 2 * 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Failure condition for each rule. A rule's position determines its bit, so add new rules at the end.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "few_letters": "100 * n_letter_words < 70 * n_words",
    "shouting": "2 * n_upper_words > n_words",
    "one_word_dominates": "100 * n_top_word > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 20 * line_chars",
    "only_bullets": "n_lines > 2 AND 100 * n_bullet_lines > 90 * n_lines",
    "many_ellipses": "n_ellipsis_lines > 1 AND 100 * n_ellipsis_lines > 30 * n_lines",
    "abusive": "n_abusive_words > 1 AND 200 * n_abusive_words > n_words",
    "few_sentences": "100 * n_sentence_lines < 12 * n_lines",
    "too_long": "n_words > 100000",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A set of rules that a document must all pass. Use a new version whenever a policy changes."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(self.mask) == 0


BASE = QualityPolicy("base-1", ("too_short", "repeated_passages"))
STANDARD = QualityPolicy(
    "standard-1",
    (
        *BASE.rules,
        "odd_word_length",
        "many_symbols",
        "few_letters",
        "shouting",
        "one_word_dominates",
        "repeated_lines",
        "only_bullets",
        "many_ellipses",
        "abusive",
    ),
)
STRICT = QualityPolicy("strict-1", (*STANDARD.rules, "few_sentences", "too_long"))


def compute_quality_metrics(
    docs: DataFrame, abusive_words: Sequence[str] = ABUSIVE_WORDS
) -> DataFrame:
    """Return ``doc_id``, the ``MEASUREMENTS`` of the full text and ``failure_bits`` for each input row.

    Null text is treated as empty: all measurements are 0 and it fails ``too_short``. Rows are evaluated independently,
    so null ids and duplicate rows pass through, and empty input returns no rows. Other columns are ignored.
    """
    metrics = with_struct_fields(
        docs.select("doc_id", "text"), _measurements_column(abusive_words), MEASUREMENTS
    ).drop("text")
    return metrics.withColumn("failure_bits", _failure_bits())


def apply_policy(metrics: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Add the policy's pass/fail flag (``kept``) and version (``policy``) to the quality metrics."""
    return metrics.withColumns(
        {"kept": policy.keeps(F.col("failure_bits")), "policy": F.lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame,
    policy: QualityPolicy = STANDARD,
    abusive_words: Sequence[str] = ABUSIVE_WORDS,
) -> DataFrame:
    """Return the rows that pass the policy, unchanged and without a shuffle. See ``compute_quality_metrics``."""
    row_col = unused_column_name(docs)
    with_metrics = docs.select(
        F.struct("*").alias(row_col),
        _measurements_column(abusive_words).alias("measured"),
    )
    return (
        with_metrics.select(row_col, "measured.*")
        .filter(policy.keeps(_failure_bits()))
        .select(f"{row_col}.*")
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = STANDARD
) -> DataFrame:
    """Return one row per rule with its failure counts and marginal impact under a policy. Empty input returns no rows.

    ``decided_docs`` and ``decided_words`` count what would be recovered by dropping an enforced rule, or rejected by
    adding an unenforced one. The metrics are pre-aggregated to one row per ``failure_bits`` value.
    """
    counts_by_mask = metrics.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = F.array(
        *(
            F.struct(F.lit(name).alias("rule"), F.lit(bit).alias("bit"))
            for name, bit in RULE_BITS.items()
        )
    )
    failure_bits = F.col("failure_bits")
    rule_bit = F.col("bit")
    fails_rule = failure_bits.bitwiseAND(rule_bit) != 0
    is_sole_failure = fails_rule & policy.keeps(failure_bits.bitwiseXOR(rule_bit))
    totals = [
        F.sum(F.when(condition, F.col(unit)).otherwise(0)).alias(f"{label}_{unit}")
        for label, condition in (("failed", fails_rule), ("decided", is_sole_failure))
        for unit in ("docs", "words")
    ]
    enforced = (rule_bit.bitwiseAND(policy.mask) != 0).alias("enforced")
    return (
        counts_by_mask.select("*", F.inline(rules))
        .groupBy("rule", enforced)
        .agg(*totals)
    )


def _failure_bits() -> Column:
    failures = (
        F.when(F.expr(condition), RULE_BITS[name]).otherwise(0).cast("long")
        for name, condition in RULES.items()
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), failures)


def _measurements_column(abusive_words: Sequence[str]) -> Column:
    schema = ", ".join(f"{name} long" for name in MEASUREMENTS)
    return text_udf(
        partial(_measure_batch, abusive_words=list(abusive_words)), schema, _BATCH_BYTES
    )("text")


def _measure_batch(texts: pa.Array, abusive_words: list[str]) -> pa.Array:
    metrics = _measure_words(texts, abusive_words) | _measure_lines(texts)
    return pa.StructArray.from_arrays(
        [metrics[name].astype(np.int64) for name in MEASUREMENTS], MEASUREMENTS
    )


def _measure_words(texts: pa.Array, abusive_words: list[str]) -> dict[str, np.ndarray]:
    words, row_indices = split_words(texts)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    normalised = pc.utf8_lower(pc.utf8_trim(vocabulary, ".,;:!?\"'()"))
    per_word = {
        "word_chars": pc.utf8_length(vocabulary),
        "n_symbols": pc.count_substring_regex(vocabulary, "[#*$%&|<>]"),
        "n_letter_words": pc.match_substring_regex(vocabulary, r"\pL"),
        "n_upper_words": pc.utf8_is_upper(vocabulary),
        "n_abusive_words": pc.is_in(
            normalised, pa.array(abusive_words, normalised.type)
        ),
    }
    metrics = {
        name: np.bincount(row_indices, np.asarray(value)[word_ids], len(texts))
        for name, value in per_word.items()
    }
    row_word_keys, counts = np.unique(row_indices << 32 | word_ids, return_counts=True)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, row_word_keys >> 32, counts)
    return metrics | {
        "n_words": np.bincount(row_indices, minlength=len(texts)),
        "n_top_word": top_word_counts,
        "n_repeat_words": np.bincount(
            row_indices[_in_repeated_windows(word_ids, row_indices)],
            minlength=len(texts),
        ),
    }


def _in_repeated_windows(word_ids: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Flag words in n-grams that repeat within a text. Candidates are found by hash, then verified word by word."""
    n_windows = max(len(word_ids) - WINDOW_WORDS + 1, 0)
    hashes = row_indices[:n_windows].astype(np.uint64)
    unsigned_ids = word_ids.astype(np.uint64)
    for offset in range(WINDOW_WORDS):
        hashes = hashes * _HASH_MULTIPLIER + unsigned_ids[offset : offset + n_windows]
    starts = np.flatnonzero(row_indices[:n_windows] == row_indices[WINDOW_WORDS - 1 :])
    ngram_ids = dense_ranks(hashes[starts])
    starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]

    ngram_ids = row_indices[starts]
    for offset in range(WINDOW_WORDS):
        ngram_ids = dense_ranks(ngram_ids << 32 | word_ids[starts + offset])
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(WINDOW_WORDS)
    ] = True
    return is_repeated


def _measure_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(line_lists.flatten())
    is_non_blank = pc.not_equal(trimmed, "")
    lines = line_lists.flatten().filter(is_non_blank)
    trimmed = trimmed.filter(is_non_blank)
    row_indices = line_lists.value_parent_indices().filter(is_non_blank).to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(
            row_indices << 32 | lines.dictionary_encode().indices.to_numpy(),
            return_index=True,
        )[1]
    ] = False
    line_lengths = pc.utf8_length(lines).to_numpy()
    suffixes = pc.utf8_slice_codeunits(trimmed, -3)
    per_line = {
        "n_lines": np.ones(len(lines)),
        "line_chars": line_lengths,
        "n_dup_lines": is_duplicate,
        "dup_line_chars": is_duplicate * line_lengths,
        "n_bullet_lines": pc.match_substring_regex(trimmed, r"^[-*•‣◦]\s"),
        "n_ellipsis_lines": pc.match_substring_regex(suffixes, r"(\.\.\.|…)$"),
        "n_sentence_lines": pc.match_substring_regex(suffixes, '[.!?"”。！？]$'),
    }
    return {
        name: np.bincount(row_indices, np.asarray(value), len(texts))
        for name, value in per_line.items()
    }
