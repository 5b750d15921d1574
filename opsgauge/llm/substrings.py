"""Exact substring deduplication: remove long byte strings that repeat in a corpus, using suffix sorting.

The problem is described in Lee et al., "Deduplicating training data makes language models better" (2022). Shuffling
every suffix would cost many times the corpus size, so suffixes are shuffled in fragments. A suffix's anchor is its
minimizer: the substring with the smallest hash within its first ``length`` bytes. A fragment is a run of consecutive
suffixes with the same anchor. Suffixes whose first ``length`` bytes match have the same anchor, so:

1. A fragment with a unique anchor contains no repeats, and its content is never shuffled.
2. Identical fragments are deduplicated and counted, so large numbers of copies do not cause skew.
3. The rest are partitioned by anchor, and each task sorts its suffixes blockwise with a difference cover.
4. A skewed anchor, with too many distinct fragments for a block, is split by refragmenting with longer anchors.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsgauge.functions.columns import let
from opsgauge.llm.batches import (
    key_change_mask,
    flatten_to_bytes,
    run_starts,
    slices_by_size,
    concat_ranges,
    align_batches_to_groups,
)
from opsgauge.llm.difference_cover import SuffixSorter
from opsgauge.llm.documents import document_key, text_or_empty, join_document_results
from opsgauge.operators.groups import join_group_aggregates
from opsgauge.session import materialize

_FRAGMENT_FIELDS = (
    "start int, size int, anchor long, fingerprint long, copies long, nth int"
)
_BATCH_BYTES = 4 * 2**20
_BLOCK_BYTES = 2**20
_BUCKET_SUFFIXES = 2**14
_HASH_CHUNK_SIZE = 2**15
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_substrings(
    docs: DataFrame, length: int = 200, max_variants: int = 2000
) -> DataFrame:
    """Remove from each ``text`` all bytes covered by a substring of ``length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first, and repeats within one text count. Adds ``removed_spans``, the
    sorted maximal removed ranges (``start``, ``end``), and ``kept_bytes``, the remaining bytes; a span boundary may
    split a multibyte character. ``max_variants`` limits the work per task and does not affect the result.

    All input rows and columns are preserved, except that existing columns with those two names are overwritten. Null
    text is treated as empty, and text shorter than ``length`` is unchanged. Ids may be null or non-unique, and
    duplicate rows count as repeats of each other. Empty input returns no rows.
    """
    content = text_or_empty().cast("binary")
    texts = docs.select(
        document_key().alias("doc"),
        content.alias("content"),
        F.lit(1).cast("long").alias("copies"),
    )
    anchor_sizes = sorted(
        {max(length * percent // 100, 1) for percent in (20, 80, 100)}
    )
    spans = _merge_spans(
        _find_repeated_spans(texts, length, anchor_sizes, max_variants)
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        removed_spans = F.coalesce(result["spans"], F.array())
        return {
            "kept_bytes": let(content, lambda data: _remove_spans(data, removed_spans)),
            "removed_spans": removed_spans,
        }

    return join_document_results(
        docs, document_key(), materialize(spans), build_output_columns
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, anchor_sizes: Sequence[int], max_variants: int
) -> DataFrame:
    """Return the repeated spans (``doc``, ``start``, ``end``), counting each ``content`` as ``copies`` occurrences."""
    schema = f"doc {texts.schema['doc'].dataType.simpleString()}, {_FRAGMENT_FIELDS}"
    fragments = texts.mapInArrow(
        partial(_split_into_fragments, length=length, anchor_size=anchor_sizes[0]),
        schema + ", twice boolean",
    )
    # Salt the key with nth to avoid skew: each window partition gets at most one row per batch.
    has_shared_anchor = F.count("*").over(Window.partitionBy("anchor", "nth")) > 1
    candidates = materialize(
        fragments.withColumn("twice", F.col("twice") | has_shared_anchor)
        .filter("twice")
        .drop("twice", "nth")
    )

    variants = _deduplicate_fragments(
        candidates, texts, max_variants if anchor_sizes[1:] else None
    )
    blocks = (
        variants.filter("NOT crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    fragment_spans = blocks.mapInArrow(
        partial(_sort_blocks, length=length),
        "anchor long, fingerprint long, start int, end int",
    )
    skewed_fragments = variants.filter("crowded").select(
        F.struct("anchor", "fingerprint").alias("doc"), "content", "copies"
    )
    if not skewed_fragments.isEmpty():
        skewed_spans = _find_repeated_spans(
            skewed_fragments, length, anchor_sizes[1:], max_variants
        )
        fragment_spans = fragment_spans.unionByName(
            skewed_spans.select("doc.*", "start", "end")
        )
    spans_with_offsets = candidates.withColumnRenamed("start", "offset").join(
        fragment_spans, ["anchor", "fingerprint"]
    )
    return spans_with_offsets.selectExpr(
        "doc", "offset + start AS start", "offset + end AS end"
    )


def _deduplicate_fragments(
    fragments: DataFrame, texts: DataFrame, max_variants: int | None
) -> DataFrame:
    """Return distinct fragments with their ``content``, ``copies`` and a ``crowded`` flag for skewed anchors."""
    representative = F.min(F.struct("doc", "start", "size")).alias("example")
    distinct_fragments = fragments.groupBy("anchor", "fingerprint").agg(
        F.sum("copies").alias("copies"), representative
    )
    variant_counts = fragments.groupBy("anchor").agg(
        F.count_distinct("fingerprint").alias("variants")
    )
    skewed_anchors = variant_counts.filter(F.col("variants") > F.lit(max_variants))
    flagged_fragments = join_group_aggregates(
        distinct_fragments, skewed_anchors, "anchor"
    ).withColumn("crowded", F.col("variants").isNotNull())
    request = F.struct(
        "anchor", "fingerprint", "copies", "crowded", "example.start", "example.size"
    )
    requests_by_doc = flagged_fragments.groupBy("example.doc").agg(
        F.collect_list(request).alias("requests")
    )

    def extract_fragments(content: Column) -> Column:
        def attach_content(request: Column) -> Column:
            fragment_content = F.substring(
                content, request["start"] + 1, request["size"]
            )
            return request.withField("content", fragment_content).dropFields(
                "start", "size"
            )

        return F.transform("requests", attach_content)

    texts_with_requests = texts.join(requests_by_doc.hint("shuffle_hash"), "doc")
    return materialize(
        texts_with_requests.select(F.inline(let(F.col("content"), extract_fragments)))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans, and return one row per ``doc`` with its sorted ``spans``."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    marked_spans = spans.withColumn(
        "opening",
        F.when(prev_max_end.isNull() | (prev_max_end < F.col("start")), F.col("start")),
    )
    merged_spans = marked_spans.select(
        "doc", F.max("opening").over(doc_window).alias("start"), "end"
    )
    merged_spans = merged_spans.groupBy("doc", "start").agg(F.max("end").alias("end"))
    return merged_spans.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    # Casting between binary and string preserves the bytes, even if they are not valid UTF-8.
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.concat_ws("", parts).cast("binary")


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch], length: int, anchor_size: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into fragments. Per batch, ``nth`` numbers an anchor's fragments and ``twice`` flags repeats."""
    for texts in (
        batch[row_slice]
        for batch in batches
        for row_slice in slices_by_size(batch["content"], _BATCH_BYTES)
    ):
        data, offsets = flatten_to_bytes(texts["content"])
        if len(data) < length:
            continue
        run_offsets, min_hashes, anchor_positions = _find_anchor_runs(
            data, length, anchor_size
        )
        start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        boundaries = np.union1d(run_offsets, np.append(offsets, start_limits))
        row_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        in_bounds = boundaries[:-1] < start_limits[row_indices]
        starts, ends, row_indices = (
            boundaries[:-1][in_bounds],
            boundaries[1:][in_bounds] + length - 1,
            row_indices[in_bounds],
        )
        anchors = min_hashes[np.searchsorted(run_offsets, starts, side="right") - 1]

        order = np.argsort(anchors)
        group_sizes = np.diff(run_starts(anchors[order]), append=len(order))
        starts, ends, row_indices, anchors = (
            starts[order],
            ends[order],
            row_indices[order],
            anchors[order],
        )
        copies, view = texts["copies"].to_numpy()[row_indices], data.data
        fingerprints = (
            xxhash.xxh3_64_intdigest(view[start:end])
            for start, end in zip(starts.data, ends.data, strict=True)
        )
        # If a fragment continues past a suffix that starts with the anchor, it contains the anchor more than once.
        has_repeated_anchor = np.searchsorted(
            anchor_positions, starts
        ) < np.searchsorted(anchor_positions, ends - length)
        yield pa.record_batch(
            {
                "doc": texts["doc"].take(row_indices),
                "start": (starts - offsets[row_indices]).astype(np.int32),
                "size": (ends - starts).astype(np.int32),
                "anchor": anchors.view(np.int64),
                "fingerprint": np.fromiter(fingerprints, np.uint64).view(np.int64),
                "copies": copies,
                "nth": concat_ranges(np.zeros_like(group_sizes), group_sizes).astype(
                    np.int32
                ),
                "twice": np.repeat(group_sizes > 1, group_sizes)
                | (copies > 1)
                | has_repeated_anchor,
            }
        )


def _find_anchor_runs(
    data: np.ndarray, length: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each anchor run's start offset and hash, and the positions of suffixes that start with their anchor."""
    chunk_results = []
    for chunk_start in range(0, len(data) - length + 1, _HASH_CHUNK_SIZE):
        hashes = data[chunk_start : chunk_start + _HASH_CHUNK_SIZE + length - 1].astype(
            np.uint64
        )
        for step in _doubling_steps(anchor_size):
            mixed = (hashes[:-step] + np.uint64(step)) * _ODD_MULTIPLIER
            hashes = mixed ^ mixed >> np.uint64(32) ^ hashes[step:]
        min_hashes = hashes
        for step in _doubling_steps(length - anchor_size + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        run_offsets = run_starts(min_hashes)
        chunk_results.append(
            (
                chunk_start + run_offsets,
                min_hashes[run_offsets],
                chunk_start + np.flatnonzero(hashes[: len(min_hashes)] == min_hashes),
            )
        )
    run_offsets, anchors, anchor_positions = map(
        np.concatenate, zip(*chunk_results, strict=True)
    )
    return (
        run_offsets[key_change_mask(anchors)],
        anchors[key_change_mask(anchors)],
        anchor_positions,
    )


def _doubling_steps(target_width: int) -> Iterator[int]:
    """Yield shifts that grow a window from one item to ``target_width`` items, at most doubling it each time."""
    width = 1
    while width < target_width:
        yield (step := min(width, target_width - width))
        width += step


def _sort_blocks(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for fragments in align_batches_to_groups(batches, ["anchor"]):
        group_starts = run_starts(fragments["anchor"].to_numpy())
        block_starts = group_starts[
            run_starts(
                flatten_to_bytes(fragments["content"])[1][group_starts] // _BLOCK_BYTES
            )
        ]
        for start, end in pairwise([*block_starts.tolist(), len(fragments)]):
            yield _find_repeats_in_block(fragments[start:end], length)


def _find_repeats_in_block(fragments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return each fragment's repeated spans by counting adjacent suffix array matches, weighted by ``copies``."""
    data, offsets = flatten_to_bytes(fragments["content"])
    sizes = np.diff(offsets)
    weights = np.repeat(
        np.minimum(fragments["copies"].to_numpy(), 2).astype(np.int8), sizes
    )
    is_repeated = np.zeros(len(data), bool)
    for order, is_new_group in SuffixSorter(data, length).buckets(
        concat_ranges(offsets[:-1], sizes - length + 1), _BUCKET_SUFFIXES
    ):
        group_ids = np.cumsum(is_new_group)
        is_repeated[order] = np.bincount(group_ids, weights[order])[group_ids] > 1

    boundaries = np.union1d(run_starts(is_repeated), offsets)
    is_repeated_run = is_repeated[boundaries[:-1]]
    starts = boundaries[:-1][is_repeated_run]
    ends = boundaries[1:][is_repeated_run] + length - 1
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    spans = {
        "start": (starts - offsets[row_indices]).astype(np.int32),
        "end": (ends - offsets[row_indices]).astype(np.int32),
    }
    return pa.record_batch(
        {name: fragments[name].take(row_indices) for name in ("anchor", "fingerprint")}
        | spans
    )
