"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

A covering family (Pagh, "Locality-sensitive hashing without false negatives", 2016) is a set of bitmasks such
that two fingerprints within the Hamming radius match under at least one mask, so there are no false negatives.
Fingerprints are deduplicated before the search. An oversized bucket is split by another covering family over its
unmasked bits, which bounds the size of every bucket while preserving that guarantee.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgauge.llm.batches import (
    sizes_to_offsets,
    key_change_mask,
    flatten_to_bytes,
    split_words,
    concat_ranges,
    text_udf,
    align_batches_to_groups,
)
from opsgauge.llm.documents import document_key, replicate_rows
from opsgauge.operators.graph import connected_components
from opsgauge.operators.groups import join_group_aggregates
from opsgauge.session import materialize

SEED = 42

_BATCH_BYTES = 2**20


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash as a long. A bit is set if over half of the XXH64 shingle hashes have it set.

    Shingles are word n-grams with A-Z lowercased, including duplicates. A text with fewer than ``shingle_words``
    words forms a single shingle. Returns 0 for null text or text without words.
    """
    return text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
        _BATCH_BYTES,
    )(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``max_bucket`` bounds the work per
    task and never changes the result. Null and empty texts share fingerprint 0 and are grouped like any others.
    Duplicate rows are preserved. Null ids are grouped too, but ``component_id`` is null only if all the group's ids
    are null. Other columns are ignored, and empty input returns no rows.
    """
    members = _assign_components(docs, shingle_words, max_distance, max_bucket)
    return members.select(
        F.col("doc.id").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 1024,
) -> DataFrame:
    """Keep exactly one row with the minimum id from each of the ``near_duplicate_groups``, with columns unchanged."""
    min_id_docs = _assign_components(
        docs, shingle_words, max_distance, max_bucket
    ).filter("doc.id <=> component_id")
    representatives = min_id_docs.groupBy("component").agg(
        F.min("doc").alias("doc"), (F.count("*") > 1).alias("ambiguous")
    )
    return replicate_rows(
        docs, document_key(), representatives.withColumn("copies", F.lit(1))
    )


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return signed 64-bit masks containing ``fixed_bits``, such that any ``radius`` other bits are unset in some mask.

    Each free bit is labelled with a non-zero vector of ``radius + 1`` bits. Each such vector defines a mask: the
    bits whose label is not orthogonal to it. For any ``radius`` labels, some vector is orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not fixed_bits >> bit & 1]
    labels = {bit: vectors[index % len(vectors)] for index, bit in enumerate(free_bits)}
    masks = {
        fixed_bits
        | sum((label & v).bit_count() % 2 << bit for bit, label in labels.items())
        for v in vectors
    }
    return sorted((mask + 2**63) % 2**64 - 2**63 for mask in masks)


def hamming_links(
    fingerprints: DataFrame, radius: int, max_bucket: int = 1024
) -> DataFrame:
    """Return edges (``source``, ``target``) between distinct ``fingerprint`` values.

    The edges produce the same connected components as linking every pair within the Hamming radius.
    """
    if max_bucket < 2**radius:
        raise ValueError(f"max_bucket must be at least {2**radius} at this radius")
    pending, masks, edges = (
        fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask")),
        [0],
        [],
    )
    while masks:
        # The number of masks is bounded by the radius, regardless of the data.
        families = F.lit([covering_masks(radius, mask) for mask in masks]).cast(
            "array<array<long>>"
        )
        refined_masks = F.map_from_arrays(F.lit(masks).cast("array<long>"), families)[
            F.col("mask")
        ]
        entries = pending.select("fingerprint", F.explode(refined_masks).alias("mask"))
        key = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key")
        entries = entries.select("fingerprint", F.struct("mask", key).alias("bucket"))
        bucket_sizes = entries.groupBy("bucket").count().filter("count > 1")
        entries = join_group_aggregates(entries, bucket_sizes, "bucket").dropna(
            subset="count"
        )
        entries = materialize(entries.select("fingerprint", "bucket.*", "count"))

        small_buckets = entries.filter(F.col("count") <= max_bucket).drop("count")
        small_buckets = small_buckets.repartition("key", "mask").sortWithinPartitions(
            "key", "mask"
        )
        edges.append(
            small_buckets.mapInArrow(
                partial(_link_buckets, radius=radius), "source long, target long"
            )
        )
        pending = entries.filter(F.col("count") > max_bucket)
        masks = [row.mask for row in pending.select("mask").distinct().collect()]
    return reduce(DataFrame.union, edges)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return each row's ``doc``, ``fingerprint``, ``component`` (never null) and ``component_id``."""
    fingerprinted = docs.select(
        document_key().alias("doc"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    members = materialize(fingerprinted)
    vertices = materialize(
        members.groupBy("fingerprint").agg(F.min("doc.id").alias("least_id"))
    )
    components = connected_components(hamming_links(vertices, max_distance, max_bucket))
    connected = materialize(
        components.toDF("fingerprint", "component").join(vertices, "fingerprint")
    )
    component_ids = connected.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    groups = vertices.join(
        join_group_aggregates(connected.drop("least_id"), component_ids, "component"),
        "fingerprint",
        "left",
    )
    return join_group_aggregates(members, groups, "fingerprint").select(
        "doc",
        "fingerprint",
        F.coalesce("component", "fingerprint").alias("component"),
        F.coalesce("component_id", "least_id").alias("component_id"),
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, row_indices = split_words(pc.ascii_lower(texts))
    word_bytes, word_starts = flatten_to_bytes(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    n_words = np.bincount(row_indices, minlength=len(texts))
    widths = np.clip(n_words, 1, shingle_words)
    n_shingles = n_words - widths + 1
    first_word_indices = concat_ranges(sizes_to_offsets(n_words)[:-1], n_shingles)
    starts = word_starts[first_word_indices]
    ends = word_starts[first_word_indices + np.repeat(widths, n_shingles)] - 1

    data = word_bytes.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(data[a:b], SEED) for a, b in zip(starts.data, ends.data, strict=True)),
        "<u8",
    )
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    bit_counts = np.array(
        [
            part.sum(axis=0, dtype=np.uint32)
            for part in np.split(bits, sizes_to_offsets(n_shingles)[1:-1])
        ]
    )
    return pa.array(
        np.packbits(bit_counts > n_shingles[:, None] // 2, axis=1).view("<i8").ravel()
    )


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within each bucket and yield edges from each component's root to its other members."""
    for entries in align_batches_to_groups(batches, ["key", "mask"]):
        fingerprints = entries["fingerprint"].to_numpy()
        bucket_ids = np.append(
            np.cumsum(
                key_change_mask(entries["key"].to_numpy(), entries["mask"].to_numpy())
            ),
            0,
        )
        indices = np.arange(len(fingerprints))
        roots, left = indices.copy(), indices
        for offset in count(1):
            left = left[bucket_ids[left] == bucket_ids[left + offset]]
            if not len(left):
                break
            matches = left[
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
                )
                <= radius
            ]
            roots = _union_components(roots, matches, matches + offset)
        is_non_root = roots != indices
        yield pa.record_batch(
            {
                "source": fingerprints[roots[is_non_root]],
                "target": fingerprints[is_non_root],
            }
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
