"""Parse a SentencePiece model file into the arrays used for encoding."""

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2

SPACE_MARKER = "▁"


@dataclass(frozen=True)
class MergeHistories:
    """The sequence of BPE merges that builds each piece from its characters when it is encoded in isolation.

    The states of piece p start at ``first_state[p]``. For each state, ``heads`` and ``tails`` hold the first and last
    piece ids, and ``ranks`` holds the rank of the next merge. Lower ranks merge first; infinity means no merge.
    ``pairs`` holds the sorted keys of all mergeable piece pairs, and ``pair_ranks`` holds their ranks.
    """

    first_state: np.ndarray
    heads: np.ndarray
    tails: np.ndarray
    ranks: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each concatenated pair encodes to the same two pieces, with no merge across the boundary."""
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self.first_state[left]
        right = self.first_state[right]
        while len(pending):
            keys = self.tails[left].astype(np.int64) << 32 | self.heads[right]
            pair_idx = np.searchsorted(self.pairs, keys)
            boundary_ranks = np.where(
                self.pairs[pair_idx] == keys, self.pair_ranks[pair_idx], np.inf
            )
            # Ties on rank are broken in favour of the leftmost merge.
            left_ranks = self.ranks[left]
            right_ranks = self.ranks[right]
            is_merged = (boundary_ranks < left_ranks) & (boundary_ranks <= right_ranks)
            is_compatible[pending[is_merged]] = False
            active = ~is_merged & np.isfinite(np.minimum(left_ranks, right_ranks))
            left = (left + (left_ranks <= right_ranks))[active]
            right = (right + (left_ranks > right_ranks))[active]
            pending = pending[active]
        return is_compatible


@dataclass(frozen=True)
class PieceModel:
    """A parsed vocabulary. ``matchable`` lists the ids that can match text. Only BPE models have ``histories``."""

    serialized: bytes
    pieces: list[str]
    kinds: np.ndarray
    scores: np.ndarray
    matchable: np.ndarray
    adds_prefix: bool
    histories: MergeHistories | None


@lru_cache(maxsize=4)
def parse_piece_model(serialized: bytes) -> PieceModel:
    """Parse a serialized unigram or BPE model. Raise ``ValueError`` if it has user-defined or unused pieces."""
    fields = list(_iter_protobuf_fields(serialized))
    entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == 1
    ]
    trainer, normalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (2, 3)
    )
    pieces = [entry[1].decode() for entry in entries]
    kinds = np.array([entry.get(3, NORMAL) for entry in entries], np.int8)
    scores = np.array([entry.get(2, 0.0) for entry in entries], np.float32)
    model_type = trainer.get(3, UNIGRAM)
    if (
        model_type not in (UNIGRAM, BPE)
        or not np.isin(kinds, (NORMAL, UNKNOWN, CONTROL, BYTE)).all()
    ):
        raise ValueError(
            "Only unigram and BPE models without user-defined or unused pieces are supported"
        )

    matchable, histories = np.flatnonzero(kinds == NORMAL), None
    if model_type == BPE:
        matchable, histories = _merge_histories(
            {pieces[i]: i for i in matchable.tolist()}, scores
        )
    return PieceModel(
        serialized,
        pieces,
        kinds,
        scores,
        matchable,
        bool(normalizer.get(3, True)),
        histories,
    )


def _merge_histories(
    vocab: dict[str, int], scores: np.ndarray
) -> tuple[np.ndarray, MergeHistories]:
    """Return the ids of the pieces reachable by BPE merges, along with the merge histories."""
    ranks = {piece: -float(scores[piece_id]) for piece, piece_id in vocab.items()}
    reachable = []
    states = [(0, 0, math.inf)]
    first_state = np.zeros(len(scores), np.int64)
    for piece, piece_id in vocab.items():
        symbols, first_state[piece_id] = list(piece), len(states)
        if not all(symbol in vocab for symbol in symbols):
            raise ValueError(
                f"The piece {piece!r} holds a character that is not a piece itself"
            )
        while True:
            merges = (
                (ranks.get(a + b, math.inf), pos)
                for pos, (a, b) in enumerate(pairwise(symbols))
            )
            rank, pos = min(merges, default=(math.inf, 0))
            states.append((vocab[symbols[0]], vocab[symbols[-1]], rank))
            if rank == math.inf:
                break
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        reachable += [piece_id] * (len(symbols) == 1)

    splits = (
        (piece[:pos], piece[pos:], rank)
        for piece, rank in ranks.items()
        for pos in range(1, len(piece))
    )
    pairs = sorted(
        (vocab[a] << 32 | vocab[b], rank)
        for a, b, rank in splits
        if a in vocab and b in vocab
    )
    heads, tails, next_ranks = zip(*states, strict=True)
    keys, pair_ranks = zip(*pairs, (2**63 - 1, math.inf), strict=True)
    return np.array(reachable), MergeHistories(
        first_state,
        np.int32(heads),
        np.int32(tails),
        np.float32(next_ranks),
        np.int64(keys),
        np.float32(pair_ranks),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield (field number, value) pairs from a protobuf message. Values are integers, 32-bit floats or bytes."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            value, offset, shift = (
                value | (message[offset] & 0x7F) << shift,
                offset + 1,
                shift + 7,
            )
            if message[offset - 1] < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            value, offset = message[offset : offset + size], offset + size
            yield field_number, (
                struct.unpack("<f", value)[0] if wire_type == 5 else value
            )
