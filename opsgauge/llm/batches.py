"""Arrow and NumPy helpers for the work that a task does on one batch of rows."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def text_udf(
    compute: Callable[[pa.Array], pa.Array], result_type: str, batch_bytes: int
) -> Callable[..., Column]:
    """A column function that hands ``compute`` about ``batch_bytes`` of whole texts at a time, null as empty."""

    def over_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slices_by_size(texts, batch_bytes):
                yield compute(texts[rows].fill_null(""))

    return F.arrow_udf(over_texts, result_type)


def slices_by_size(texts: pa.Array, batch_bytes: int) -> list[slice]:
    """Consecutive rows of about ``batch_bytes``. A row is never cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    cuts = run_starts(sizes_to_offsets(sizes)[:-1] // batch_bytes)
    return [
        slice(first, last) for first, last in pairwise([*cuts.tolist(), len(texts)])
    ]


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by numeric keys so that no key lies in two. The groups must be bounded."""
    unfinished: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*unfinished, batch])
        last_group = run_starts(*(rows[key].to_numpy() for key in keys))[-1]
        unfinished = [rows[last_group:]]
        if last_group:
            yield rows[:last_group]
    yield from unfinished


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and their bounds: text i runs from ``bounds[i]`` to ``bounds[i + 1]``."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All runs of anything but ASCII white space, in order, and the row that each is in."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.not_equal(words, "")
    return words.filter(filled), lists.value_parent_indices().filter(filled).to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def key_change_mask(*keys: np.ndarray) -> np.ndarray:
    """True for the first item and for each that differs from the one before in some key."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def run_starts(*keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(key_change_mask(*keys))


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Each key's place among the distinct keys, from 1."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(key_change_mask(keys[order]))
    return ranks


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of many ranges, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def sliding_window_strings(data: np.ndarray, length: int) -> np.ndarray:
    """For each position, the next ``length`` items as one sortable string. The data is stored only once."""
    padded = np.concatenate([data, np.zeros(length, data.dtype)]).astype(
        data.dtype.newbyteorder(">"), copy=False
    )
    return np.ndarray(
        len(data), f"S{length * data.itemsize}", padded, strides=data.itemsize
    )
