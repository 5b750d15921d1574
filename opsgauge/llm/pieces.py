"""SentencePiece encoding and decoding using suffix-array matching.

Each task concatenates the distinct words of a batch and builds a suffix array over them. A binary search per piece
finds the range of all its occurrences. These form the edges of a lattice, which are sorted by position and relaxed,
vectorised across all words.

For a unigram model, relaxation keeps the edge with the best path score (Viterbi). BPE scores are merge ranks and
cannot be meaningfully summed. Instead, the BPE encoding is the unique path on which every adjacent pair of pieces is
compatible, meaning that it encodes to the same two pieces in isolation (Berglund and van der Merwe, "Formalizing BPE
tokenization", 2023), so relaxation keeps the one edge compatible with the preceding piece. In both cases, the token
ids match those produced by SentencePiece itself.
"""

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from opsgauge.llm.batches import (
    sizes_to_offsets,
    dense_ranks,
    flatten_to_bytes,
    run_starts,
    slices_by_size,
    concat_ranges,
    sliding_window_strings,
)
from opsgauge.llm.documents import with_struct_fields
from opsgauge.llm.piece_model import (
    BYTE,
    CONTROL,
    SPACE_MARKER,
    UNKNOWN,
    PieceModel,
    parse_piece_model,
)

UNKNOWN_SURFACE = " ⁇ "

_OUTPUT_FIELDS = ("n_tokens", "token_ids", "round_trip")
_BATCH_BYTES = 6 * 2**20
_LATTICE_BYTES = 2**19
_MEMO_BITS = 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def load_piece_model(
    spark: SparkSession, name: str, folder: str | None = None
) -> PieceModel:
    """Load a model file from ``folder`` through Spark, or from the local ``TOKENIZER_DIR`` if no folder is given."""
    if folder is not None:
        return parse_piece_model(
            bytes(
                spark.read.format("binaryFile").load(f"{folder}/{name}").first().content
            )
        )
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return parse_piece_model(file.read())


def tokenize(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each full text, adding ``token_ids`` (without BOS/EOS tokens), ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to the original text. It is false if normalisation changes the text or
    the text contains "▁", the SentencePiece space marker. Null text gives null ids and empty text gives an
    empty array; both round-trip. Rows are processed independently, without a shuffle, so duplicates are preserved and
    empty input returns no rows. Existing columns with these three names are overwritten; all others pass through.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(model)
        decoder = _Decoder(model)
        for texts in (
            batch[rows]
            for batch in batches
            for rows in slices_by_size(batch, _BATCH_BYTES)
        ):
            ids = encoder.encode(texts)
            round_trip = pc.equal(decoder.decode(ids), texts).fill_null(True)
            yield pa.StructArray.from_arrays(
                [ids.value_lengths().fill_null(0).cast(pa.int64()), ids, round_trip],
                _OUTPUT_FIELDS,
            )

    encoded = F.arrow_udf(
        encode_batches, "n_tokens long, token_ids array<int>, round_trip boolean"
    )("text")
    return with_struct_fields(docs, encoded, _OUTPUT_FIELDS)


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode arrays of token ids to text. A null array returns null, and control tokens are skipped.

    Null or out-of-range ids decode as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_Decoder(model).decode, batches)

    return F.arrow_udf(decode_batches, "string")(ids)


class _Decoder:
    """Decodes batches of token ids using lookup tables built once per task."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(
            map(_surface, model.pieces, model.kinds.tolist()), pa.binary()
        )
        self._unknown = int(np.argmax(model.kinds == UNKNOWN))
        self._adds_prefix = model.adds_prefix

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        surfaces = self._surfaces.take(
            np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        )
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, surfaces), pa.scalar(b"")
        )
        texts = [
            data.removeprefix(b" " * self._adds_prefix).decode(errors="replace")
            for data in joined.to_pylist()
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(id_lists.is_null()))


def _surface(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes.fromhex(piece[3:-1])
    return (
        {UNKNOWN: UNKNOWN_SURFACE, CONTROL: ""}
        .get(kind, piece.replace(SPACE_MARKER, " "))
        .encode()
    )


class _Encoder:
    """Encodes batches of texts using lookup tables built once per task."""

    def __init__(self, model: PieceModel):
        self._model = model
        # The normalisation rules are stored as a compiled automaton that only the SentencePiece library can read.
        self._normalize = SentencePieceProcessor(model_proto=model.serialized).normalize
        self._sizes = np.array([len(piece) for piece in model.pieces])
        self._ids = model.matchable[
            np.argsort(self._sizes[model.matchable], kind="stable")
        ]
        pieces = [model.pieces[piece_id] for piece_id in self._ids.tolist()]
        self._depth = len(pieces[-1])
        self._spelled = (
            np.array(pieces).view(np.uint32).reshape(len(pieces), self._depth)
        )
        self._within = np.arange(self._depth) < self._sizes[self._ids, None]
        self._splits_at_spaces = not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
        )
        self._unknown = int(np.argmax(model.kinds == UNKNOWN))
        self._sizes[self._unknown] = 1
        self._byte_ids = np.flatnonzero(model.kinds == BYTE)
        self._memo = np.full(2**_MEMO_BITS, -1, np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_to_bytes(
            pa.array([self._normalize(text or "") for text in texts.to_pylist()])
        )
        word_offsets = self._word_cuts(data, text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        distinct_words = words.dictionary
        chunks = [
            self._encode_words(distinct_words[rows])
            for rows in slices_by_size(distinct_words, _LATTICE_BYTES)
        ]
        word_tokens = (
            pa.chunked_array(chunks, pa.list_(pa.int32()))
            .combine_chunks()
            .take(words.indices)
        )
        offsets = sizes_to_offsets(word_tokens.value_lengths().to_numpy())[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), word_tokens.flatten(), mask=texts.is_null()
        )

    def _word_cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return byte offsets no piece can span: text boundaries and, for most models, the start of each space run."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._splits_at_spaces:
            first_byte, second_byte, third_byte = SPACE_MARKER.encode()
            spaces = np.flatnonzero(data == first_byte)
            spaces = spaces[
                (data[spaces + 1] == second_byte) & (data[spaces + 2] == third_byte)
            ]
            is_boundary[spaces[np.diff(spaces, prepend=-4) > 3]] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data = flatten_to_bytes(words)[0]
        word_offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        starts, ids = self._edges(code_points, word_offsets)
        ends, ids = self._best_paths(len(code_points), starts, ids)
        is_unknown = ids == self._unknown
        if len(self._byte_ids):
            byte_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
            counts = np.where(is_unknown, byte_starts[ends] - byte_starts[ends - 1], 1)
            fallback_ids = self._byte_ids[
                data[
                    concat_ranges(byte_starts[ends[is_unknown] - 1], counts[is_unknown])
                ]
            ]
        else:
            counts = np.ones(len(ids), np.int64)
            fallback_ids = self._unknown
        tokens = np.repeat(ids, counts).astype(np.int32)
        tokens[np.repeat(is_unknown, counts)] = fallback_ids
        if not len(self._byte_ids):
            counts[1:] -= (
                is_unknown[1:] & is_unknown[:-1] & ~np.isin(ends[:-1], word_offsets)
            )
            tokens = tokens[counts > 0]
        offsets = sizes_to_offsets(counts)[
            np.searchsorted(ends, word_offsets, side="right")
        ]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)

    def _edges(
        self, code_points: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and id of every piece match within a word, shortest pieces first.

        Out-of-vocabulary characters map to the unknown piece.
        """
        alphabet = np.zeros(max(code_points.max(), self._spelled.max()) + 1, np.uint32)
        alphabet[code_points] = 1
        alphabet *= np.cumsum(alphabet, dtype=np.uint32)
        alphabet = alphabet.astype(np.min_scalar_type(alphabet.max()))
        patterns = alphabet[self._spelled] * self._within
        is_candidate = ((patterns > 0) == self._within).all(axis=1)
        patterns = patterns[is_candidate]
        char_mask = self._within[is_candidate]

        symbols = alphabet[code_points]
        suffixes = _suffix_array(symbols, self._depth)
        prefixes = sliding_window_strings(symbols, self._depth)
        lower = _bisect(prefixes, suffixes, patterns, np.less)
        upper = _bisect(
            prefixes,
            suffixes,
            np.where(char_mask, patterns, alphabet.max()),
            np.less_equal,
        )
        starts = suffixes[concat_ranges(lower, upper - lower)]
        ids = np.repeat(self._ids[is_candidate], upper - lower)
        in_word = (
            starts + self._sizes[ids]
            <= np.repeat(word_offsets[1:], np.diff(word_offsets))[starts]
        )
        unknown = np.ones(len(symbols), bool)
        unknown[starts[self._sizes[ids] == 1]] = False
        unknown = np.flatnonzero(unknown)
        return np.append(unknown, starts[in_word]), np.append(
            np.full(len(unknown), self._unknown), ids[in_word]
        )

    def _best_paths(
        self, size: int, starts: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and id of each piece on the best path through the lattice.

        Positions that no edge spans split the lattice into independent segments.
        """
        ends = starts + self._sizes[ids]
        is_boundary = (
            np.cumsum(
                np.bincount(starts + 1, minlength=size + 1)
                - np.bincount(ends, minlength=size + 1)
            )
            == 0
        )
        boundaries = np.flatnonzero(is_boundary)
        steps = concat_ranges(
            np.zeros(len(boundaries) - 1, np.int64), np.diff(boundaries)
        )
        steps = steps.astype(np.min_scalar_type(steps.max()))[ends - 1]
        order = np.argsort(steps, kind="stable")

        best_pieces = np.zeros(size + 1, np.int64)
        best_scores = np.full(size + 1, -np.inf)
        for lower, upper in pairwise([*run_starts(steps[order]), len(order)]):
            edges = order[lower:upper]
            start = starts[edges]
            end = ends[edges]
            piece = ids[edges]
            selected = is_boundary[start]
            if self._model.histories:
                selected[~selected] = self._stay_apart(
                    best_pieces[start[~selected]], piece[~selected]
                )
            else:
                path_score = np.where(
                    selected, 0, best_scores[start]
                ) + self._path_scores(piece)
                np.maximum.at(best_scores, end, path_score)
                selected = path_score == best_scores[end]
            best_pieces[end[selected]] = piece[selected]

        on_path = np.zeros(size + 1, bool)
        positions = boundaries[1:]
        while len(positions):
            on_path[positions] = True
            positions = positions - self._sizes[best_pieces[positions]]
            positions = positions[~is_boundary[positions]]
        return np.flatnonzero(on_path), best_pieces[on_path]

    def _path_scores(self, piece_ids: np.ndarray) -> np.ndarray:
        """Look up piece scores. Unknown characters get the minimum score minus a penalty of 10."""
        scores = self._model.scores
        return np.where(
            piece_ids == self._unknown, scores.min() - 10, scores[piece_ids]
        )

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check BPE pair compatibility. Pairs recur frequently, so recent results are kept in a fixed-size cache."""
        keys = left << 31 | right
        slots = (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - _MEMO_BITS)
        ).view(np.int64)
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != keys)
        if len(misses):
            pairs, inverse = np.unique(keys[misses], return_inverse=True)
            entries[misses] = (
                pairs << 1
                | self._model.histories.stay_apart(pairs >> 31, pairs & 2**31 - 1)
            )[inverse]
            self._memo[slots[misses]] = entries[misses]
        return entries & 1 == 1


def _suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted by at least the first ``depth`` symbols of each suffix.

    Each pass packs as many ranks as fit into one sort key.
    """
    ranks, span = symbols.astype(np.int64), 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        ranks_per_key = min(63 // rank_bits, -(-depth // span))
        keys = ranks
        for i in range(1, ranks_per_key):
            keys = keys << rank_bits
            keys[: -i * span] |= ranks[i * span :]
        span *= ranks_per_key
        if span >= depth:
            return np.argsort(keys)
        ranks = dense_ranks(keys)


def _bisect(
    prefixes: np.ndarray,
    suffixes: np.ndarray,
    patterns: np.ndarray,
    comparator: np.ufunc,
) -> np.ndarray:
    """Binary search the suffix array, returning how many suffixes precede each pattern under ``comparator``."""
    search_keys = (
        patterns.astype(patterns.dtype.newbyteorder(">")).view(prefixes.dtype).ravel()
    )
    counts = np.zeros(len(search_keys), np.int64)
    for bit in reversed(range(len(suffixes).bit_length())):
        probes = np.minimum(counts + (1 << bit), len(suffixes))
        counts = np.where(
            comparator(prefixes[suffixes[probes - 1]], search_keys), probes, counts
        )
    return counts
