"""Language identification with a byte-level convolutional neural network.

The network embeds a fixed-length window of bytes, then applies convolution filters of several widths, max pooling
and a softmax (Kim, "Convolutional neural networks for sentence classification", 2014). It has a few thousand weights
and is trained on a bounded sample. At inference, the entire text is split into windows, and their probabilities are
averaged, weighted by window length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgauge.llm.batches import (
    sizes_to_offsets,
    flatten_to_bytes,
    concat_ranges,
    text_udf,
)
from opsgauge.llm.documents import with_struct_fields
from opsgauge.session import materialize

UNDETERMINED = "und"

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
EMBEDDING_SIZE = 8

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PADDING_ID = 256
_EXCERPT_CHARS = 512
_WINDOWS_PER_BATCH = 64
_BATCH_BYTES = 2**20
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. All filters share one matrix, with narrower filters zero-padded at the end."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self._classify(self._responses(windows).max(axis=0))[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each weight array."""
        feature_maps = self._responses(windows)
        features, logit_grads = self._classify(feature_maps.max(axis=0))
        example_indices = np.arange(len(labels))
        logit_grads[example_indices, labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = logit_grads @ self.output.T * (features > 0)
        # Max pooling propagates the gradient only to the bytes that produced each filter's maximum activation.
        argmax_bytes = windows[
            example_indices[:, None, None],
            feature_maps.argmax(axis=0)[:, :, None] + np.arange(_MAX_FILTER_WIDTH),
        ]
        embedding_grads = (pooled_grads[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        return {
            "embedding": np.stack(
                [
                    np.bincount(argmax_bytes.ravel(), grad, len(self.embedding))
                    for grad in embedding_grads.T
                ],
                axis=1,
            ),
            "filters": np.einsum(
                "wf,wfi->if",
                pooled_grads,
                self.embedding[argmax_bytes].reshape(*pooled_grads.shape, -1),
            ),
            "filter_bias": pooled_grads.sum(axis=0),
            "output": features.T @ logit_grads,
            "output_bias": logit_grads.sum(axis=0),
        }

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, indexed by position, window and filter."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ].swapaxes(0, 1)
        return patches @ self.filters

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = (features @ self.output + self.output_bias).astype(np.float64)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_language_model(
    labelled: DataFrame,
    max_examples: int = 20_000,
    filters_per_width: int = 16,
    steps: int = 800,
    seed: int = 0,
) -> LanguageModel | None:
    """Train a classifier on the ``text`` and ``lang`` columns, or return None if no labelled text contains a letter.

    Collects at most ``max_examples`` excerpts of up to 512 characters, with an equal quota per language. Sampling is
    based on a hash of the text, so duplicate rows count once and row order does not matter.
    """
    sample = _sample_training_examples(labelled, max_examples, seed)
    if not sample:
        return None
    languages, labels = np.unique(
        [language for language, _ in sample], return_inverse=True
    )
    data, offsets = flatten_to_bytes(
        pc.utf8_lower(pa.array([excerpt for _, excerpt in sample]))
    )
    rng = np.random.default_rng(seed)

    def init_weights(*shape: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    widths = np.repeat(FILTER_WIDTHS, filters_per_width)
    filter_mask = (
        np.arange(_MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None] < widths * EMBEDDING_SIZE
    )
    model = LanguageModel(
        tuple(languages.tolist()),
        embedding=init_weights(_PADDING_ID + 1, EMBEDDING_SIZE, scale=0.3),
        filters=init_weights(*filter_mask.shape, scale=0.2) * filter_mask,
        filter_bias=init_weights(len(widths), scale=0),
        output=init_weights(len(widths), len(languages), scale=0.1),
        output_bias=init_weights(len(languages), scale=0),
    )
    moments: dict[str, tuple] = {}
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=_WINDOWS_PER_BATCH)
        # Truncate about half of the windows to mimic short texts and the final window of long ones.
        sizes = np.minimum(
            rng.integers(4, 2 * WINDOW_BYTES, len(batch_indices)),
            np.diff(offsets)[batch_indices],
        )
        starts = rng.integers(
            offsets[batch_indices], offsets[batch_indices + 1] - sizes + 1
        )
        gradients = model.gradients(
            _extract_byte_windows(data, starts, starts + sizes), labels[batch_indices]
        )
        gradients["filters"] *= filter_mask
        _adam_step(
            model, gradients, moments, step, rate=0.02 * (1 - step / (steps + 1))
        )
    return model


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Predict ``lang_pred`` from ``text`` alone, and set ``score`` to its mean probability over the whole text.

    Returns ``und`` with score 0 if the text is null or has no letters, or if ``model`` is None. Ties go to the
    language that sorts first. Rows are processed independently, so duplicates are preserved and empty input gives
    empty output. Existing ``lang_pred`` and ``score`` columns are replaced; all others pass through.
    """
    prediction = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if model is not None:
        predict = text_udf(
            lambda texts: _predict(model, texts),
            "lang_pred string, score double",
            _BATCH_BYTES,
        )
        prediction = F.when(
            F.col("text").rlike(_LETTER_PATTERN), predict("text")
        ).otherwise(prediction)
    return with_struct_fields(docs, prediction, ["lang_pred", "score"])


def _sample_training_examples(
    labelled: DataFrame, max_examples: int, seed: int
) -> list[tuple[str, str]]:
    examples = labelled.select("lang", "text").filter(F.col("lang").isNotNull())
    language_counts = materialize(examples.groupBy("lang").count())
    quota = max_examples / max(language_counts.count(), 1)
    sample_hash = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(2**53))
    candidates = examples.filter(F.col("text").rlike(_LETTER_PATTERN)).withColumn(
        "draw", sample_hash
    )
    start = (
        F.col("draw") % F.greatest(F.length("text") - _EXCERPT_CHARS + 1, F.lit(1)) + 1
    )
    excerpts = candidates.select(
        "lang",
        "draw",
        F.substring("text", start.cast("int"), _EXCERPT_CHARS).alias("excerpt"),
    )
    sample = (
        excerpts.join(language_counts, "lang")
        .filter(F.col("draw") / 2**53 * F.col("count") < quota)
        .distinct()
    )
    capped_sample = sample.orderBy(
        F.col("draw").cast("double") * F.col("count"), "lang", "excerpt"
    ).limit(max_examples)
    return [(row.lang, row.excerpt) for row in capped_sample.collect()]


def _adam_step(
    model: LanguageModel, gradients: dict, moments: dict, step: int, rate: float
) -> None:
    for name, gradient in gradients.items():
        first_moment, second_moment = moments.get(name, (0, 0))
        moments[name] = first_moment, second_moment = (
            0.9 * first_moment + 0.1 * gradient,
            0.999 * second_moment + 0.001 * gradient**2,
        )
        weights = getattr(model, name)
        weights -= (
            rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )


def _extract_byte_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one byte window per start offset, padded past its end, with room for a filter at the last position."""
    positions = starts[:, None] + np.arange(WINDOW_BYTES + _MAX_FILTER_WIDTH - 1)
    windows = np.full(positions.shape, _PADDING_ID)
    in_bounds = positions < ends[:, None]
    windows[in_bounds] = data[positions[in_bounds]]
    return windows


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    sizes = np.maximum(np.diff(offsets), 1)
    window_counts = -(-sizes // WINDOW_BYTES)
    starts = (
        np.repeat(offsets[:-1], window_counts)
        + concat_ranges(np.zeros_like(window_counts), window_counts) * WINDOW_BYTES
    )
    ends = np.repeat(offsets[1:], window_counts)
    batches = (
        slice(start, start + _WINDOWS_PER_BATCH)
        for start in range(0, len(starts), _WINDOWS_PER_BATCH)
    )
    window_probs = np.concatenate(
        [
            model.probabilities(_extract_byte_windows(data, starts[batch], ends[batch]))
            for batch in batches
        ]
    )
    window_probs *= np.minimum(ends - starts, WINDOW_BYTES)[:, None]
    mean_probs = (
        np.add.reduceat(window_probs, sizes_to_offsets(window_counts)[:-1])
        / sizes[:, None]
    )
    predicted_languages = pa.array(model.languages).take(mean_probs.argmax(axis=1))
    return pa.StructArray.from_arrays(
        [predicted_languages, mean_probs.max(axis=1).round(4)], ["lang_pred", "score"]
    )
