"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Learned rotations (Gong and Lazebnik, "Iterative quantization", 2011) map each vector to a binary code, and each of
the code's m substrings is indexed in a separate hash table. A code within Hamming distance r of a query differs from
it by at most r / m bits in some substring, so probing the tables to that radius finds every such code (Norouzi,
Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012). Candidates are reranked exactly.

The index is split into equal-sized shards, and the queries into blocks. Each task searches one shard for one block,
so memory is bounded regardless of skew, and duplicate vectors are spread across shards like any others. Shards are
searched in waves of increasing size, in descending order of norm. Each query's current k-th best score is its
threshold for the next wave, so its search radius shrinks as the index grows. A query is pruned once the remaining
norms are too small to beat that threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from opsgauge.llm.batches import flatten_to_bytes, run_starts, concat_ranges
from opsgauge.operators.ordered import RANK, with_row_number
from opsgauge.session import materialize

SUBSTRINGS = 8
SUBSTRING_BITS = 14
CODE_BITS = SUBSTRINGS * SUBSTRING_BITS

_ROTATION_STEPS = 30
_QUERIES_AT_ONCE = 64
_SHARD_VALUES = 2**22
_LEAST_BLOCK_ROWS = 512
_WAVE_GROWTH = 4
# Norms are scaled up by this factor so that the product of two norms is always an upper bound on the computed score.
_LENGTH_SLACK = 1 + 1e-9


@dataclass(frozen=True)
class VectorIndex:
    """Sharded vector index. ``rows`` has ``vec_id``, ``embedding``, ``length`` (L2 norm), ``code`` and ``shard``."""

    rows: DataFrame
    projection: np.ndarray
    shards: int


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``vec_id`` and a non-null, non-zero ``embedding`` whose components are all finite."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def build_index(
    vectors: DataFrame,
    sample_rows: int = 4096,
    shard_rows: int | None = None,
    seed: int = 0,
) -> VectorIndex:
    """Build an index over the rows that pass ``filter_valid_vectors``.

    Rotations are fitted on at most ``sample_rows`` rows, sampled by a hash of the id. By default, a shard holds
    32 MB of doubles. Vectors are sharded by norm, which keeps the upper bound on each shard's inner products tight.
    Vectors are treated as zero-padded to the largest dimension. Other columns are ignored, and the input may be empty.
    """
    ordered = with_row_number(_with_norms(vectors), [F.desc("length"), "vec_id"])
    n_vectors, dimensions = ordered.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()

    sample_key = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(max(n_vectors, 1)))
    sample = (
        ordered.filter(sample_key < sample_rows)
        .orderBy(sample_key, "vec_id", "embedding")
        .limit(sample_rows)
    )
    sample_matrix = _to_matrix(
        sample.select("embedding").toArrow()["embedding"].combine_chunks(),
        dimensions or 1,
    )
    projection = _fit_projection(sample_matrix, seed)

    def encode(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            [
                code.tobytes()
                for code in _compute_hash_codes(
                    _to_matrix(embeddings, len(projection)), projection
                )
            ]
        )

    shard_rows = shard_rows or max(_SHARD_VALUES // max(len(projection), 64), 1)
    shard = F.floor((F.col(RANK) - 1) / shard_rows).alias("shard")
    code = F.arrow_udf(encode, "binary")("embedding").alias("code")
    rows = ordered.select(shard, "vec_id", "embedding", "length", code)
    return VectorIndex(rows, projection, -(-n_vectors // shard_rows))


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    margin: float = 1.5,
    block_rows: int = 2**14,
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The search radius grows until it covers the expected Hamming distance of the k-th best match plus ``margin``
    standard deviations. Scores are exact in double precision, and ties are broken by the smaller id. A query never
    matches its own id, and matches all other rows if there are fewer than ``k``. Queries that do not pass
    ``filter_valid_vectors`` are skipped. Repeated ids are deduplicated, keeping the highest score.
    """
    search = partial(_search_wave, index, k=k, margin=margin, block_rows=block_rows)
    queries, wave = _with_norms(queries), range(1)
    top_k = _rank_top_k(search(wave, queries.withColumn("floor", F.lit(-np.inf))), k)
    while wave := range(wave.stop, min(wave.stop * _WAVE_GROWTH, index.shards)):
        top_k = materialize(top_k)
        thresholds = top_k.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        queries_with_thresholds = queries.join(thresholds, "vec_id", "left").fillna(
            -np.inf, ["floor"]
        )
        max_norm = (
            index.rows.filter(F.col("shard") == wave.start)
            .agg(F.max("length"))
            .first()[0]
        )
        candidates = search(
            wave,
            queries_with_thresholds.filter(
                F.col("length") * max_norm >= F.col("floor")
            ),
        )
        top_k = _rank_top_k(candidates.unionByName(top_k.drop("rank")), k)
    return top_k


class SubstringTables:
    """Multi-index hash tables for one shard. ``codes`` has one column per substring."""

    def __init__(self, codes: np.ndarray):
        self._rows = np.argsort(codes.T, axis=1, kind="stable")
        self._sizes = np.array(
            [np.bincount(column, minlength=2**SUBSTRING_BITS) for column in codes.T]
        )
        self._starts = np.cumsum(self._sizes, axis=1) - self._sizes
        # Each table stores the full codes in its own sort order, so every bucket is contiguous in memory.
        self._words = [
            np.ascontiguousarray(codes[rows].view(np.uint64).T) for rows in self._rows
        ]
        masks = np.arange(2**SUBSTRING_BITS)
        self._flips = [
            masks[np.bitwise_count(masks) == n_bits]
            for n_bits in range(SUBSTRING_BITS + 1)
        ]

    def shells(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and row indices of all pairs at each Hamming distance, from 0 up to ``radii``.

        The caller may reduce ``radii`` in place between iterations.
        """
        n_rows = self._rows.shape[1]
        seen = np.zeros(len(queries) * n_rows, bool)
        pairs_by_distance = [[np.empty(0, np.int64)] for _ in range(CODE_BITS + 1)]
        for radius in range(CODE_BITS + 1):
            active = np.flatnonzero(radii >= radius)
            if not len(active):
                return
            query_idx, row_idx, distances = self._probe(
                queries[active], radius, radii[active]
            )
            pairs = active[query_idx] * n_rows + row_idx
            unseen = np.flatnonzero(~seen[pairs])
            unseen = unseen[np.argsort(distances[unseen], kind="stable")]
            seen[pairs] = True
            starts = run_starts(distances[unseen])
            for distance, group in zip(
                distances[unseen[starts]],
                np.split(pairs[unseen], starts)[1:],
                strict=True,
            ):
                pairs_by_distance[distance].append(group)
            query_idx, row_idx = np.divmod(
                np.concatenate(pairs_by_distance[radius]), n_rows
            )
            yield query_idx[radii[query_idx] >= radius], row_idx[
                radii[query_idx] >= radius
            ]

    def _probe(
        self, queries: np.ndarray, radius: int, max_distances: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Probe the buckets added at ``radius`` and return query indices, row indices and Hamming distances.

        Combined with the probes at all smaller radii, this finds every code within ``radius``.
        """
        n_bits, table = divmod(radius, SUBSTRINGS)
        keys = queries[:, table, None] ^ self._flips[n_bits]
        sizes = self._sizes[table].take(keys)
        slots = concat_ranges(self._starts[table].take(keys).ravel(), sizes.ravel())
        counts = sizes.sum(axis=1)
        words = zip(self._words[table], queries.view(np.uint64).T, strict=True)
        distances = sum(
            np.bitwise_count(stored.take(slots) ^ np.repeat(query, counts))
            for stored, query in words
        )
        hits = np.flatnonzero(distances <= np.repeat(max_distances, counts))
        return (
            np.searchsorted(np.cumsum(counts), hits, side="right"),
            self._rows[table][slots[hits]],
            distances[hits],
        )


def _with_norms(vectors: DataFrame) -> DataFrame:
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    return filter_valid_vectors(vectors).withColumn("length", norm * _LENGTH_SLACK)


def _search_wave(
    index: VectorIndex,
    wave: range,
    queries: DataFrame,
    k: int,
    margin: float,
    block_rows: int,
) -> DataFrame:
    """Return each query's top candidates from each shard in ``wave``, keeping scores of at least its ``floor``."""
    queries = with_row_number(queries, ["vec_id"])
    n_queries = queries.count()
    projection = index.projection
    # Shards are replicated once per block, so only add extra blocks when cores would otherwise be idle.
    cores_per_shard = queries.sparkSession.sparkContext.defaultParallelism // len(wave)
    blocks = range(
        max(
            -(-n_queries // block_rows),
            min(cores_per_shard, n_queries // _LEAST_BLOCK_ROWS),
            1,
        )
    )
    queries = queries.withColumn("block", F.col(RANK) % len(blocks)).drop(RANK)

    def replicate_and_group(
        df: DataFrame, key_col: str, key_range: range
    ) -> GroupedData:
        keys = F.explode(
            F.sequence(F.lit(key_range[0]).cast("long"), F.lit(key_range[-1]))
        )
        return df.withColumn(key_col, keys).groupBy("shard", "block")

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, projection, k, margin)

    shards = index.rows.filter(F.col("shard").between(wave[0], wave[-1]))
    cogrouped = replicate_and_group(shards, "block", blocks).cogroup(
        replicate_and_group(queries, "shard", wave)
    )
    return cogrouped.applyInArrow(search, "query_id long, vec_id long, score double")


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    deduplicated = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _to_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    sizes = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :dimensions]


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _fit_projection(samples: np.ndarray, seed: int) -> np.ndarray:
    """Fit enough randomly initialised rotations to produce ``CODE_BITS`` bits, using iterative quantization (ITQ)."""
    rng = np.random.default_rng(seed)
    samples = _normalize_vectors(np.unique(samples, axis=0))
    dimensions, rotations = samples.shape[1], []
    for start_bit in range(0, CODE_BITS, dimensions):
        rotation = np.linalg.qr(
            rng.normal(size=(dimensions, min(dimensions, CODE_BITS - start_bit)))
        )[0]
        for _ in range(
            _ROTATION_STEPS if len(samples) > dimensions >= SUBSTRING_BITS * 2 else 0
        ):
            u, _, vt = np.linalg.svd(
                samples.T @ np.sign(samples @ rotation), full_matrices=False
            )
            rotation = u @ vt
        rotations.append(rotation)
    return np.hstack(rotations)


def _compute_hash_codes(vectors: np.ndarray, projection: np.ndarray) -> np.ndarray:
    bits = (vectors @ projection > 0).reshape(len(vectors), SUBSTRINGS, SUBSTRING_BITS)
    return (bits @ (1 << np.arange(SUBSTRING_BITS))).astype("<u2")


def _search_shard(
    shard: pa.Table, block: pa.Table, projection: np.ndarray, k: int, margin: float
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(block):
        ids = shard["vec_id"].to_numpy()
        vectors = _to_matrix(shard["embedding"].combine_chunks(), len(projection))
        codes = (
            flatten_to_bytes(shard["code"].combine_chunks())[0]
            .view("<u2")
            .reshape(-1, SUBSTRINGS)
        )
        max_norm = shard["length"].to_numpy().max()
        search = partial(
            _search,
            SubstringTables(codes),
            ids,
            vectors,
            max_norm,
            projection,
            k=k,
            margin=margin,
        )
        results += map(search, block.to_batches(_QUERIES_AT_ONCE))
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        ["query_id", "vec_id", "score"],
    )


def _search(
    tables: SubstringTables,
    ids: np.ndarray,
    vectors: np.ndarray,
    longest: float,
    projection: np.ndarray,
    block: pa.RecordBatch,
    k: int,
    margin: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query ids, vector ids and scores of each query's top ``k`` matches in one shard."""
    query_ids = block["vec_id"].to_numpy()
    queries = _to_matrix(block["embedding"], len(projection))
    thresholds = block["floor"].to_numpy().copy()
    upper_bounds = block["length"].to_numpy() * longest
    radii = _hamming_radii(thresholds / upper_bounds, margin)
    top_k = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    for query_idx, row_idx in tables.shells(
        _compute_hash_codes(queries, projection), radii
    ):
        scores = (queries[query_idx] * vectors[row_idx]).sum(axis=1)
        is_candidate = (scores >= thresholds[query_idx]) & (
            ids[row_idx] != query_ids[query_idx]
        )
        if not is_candidate.any():
            continue
        candidates = (
            query_idx[is_candidate],
            ids[row_idx[is_candidate]],
            scores[is_candidate],
        )
        *top_k, ranks = _top_k_per_group(
            *map(np.concatenate, zip(top_k, candidates, strict=True)), k
        )
        filled_queries = top_k[0][ranks == k - 1]
        thresholds[filled_queries] = top_k[2][ranks == k - 1]
        radii[filled_queries] = _hamming_radii(
            thresholds[filled_queries] / upper_bounds[filled_queries], margin
        )
    return query_ids[top_k[0]], top_k[1], top_k[2]


def _hamming_radii(cosines: np.ndarray, margin: float) -> np.ndarray:
    """Convert cosine similarities to Hamming search radii. Each bit differs with probability angle / pi."""
    flip_prob = np.arccos(np.clip(np.nan_to_num(cosines, nan=-1), -1, 1)) / np.pi
    radii = np.ceil(
        CODE_BITS * flip_prob
        + margin * np.sqrt(CODE_BITS * flip_prob * (1 - flip_prob))
    )
    return np.minimum(radii, CODE_BITS).astype(np.uint8)


def _top_k_per_group(
    groups: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Select each group's top ``k`` distinct ids by descending score, then ascending id, with zero-based ranks."""
    order = np.lexsort((-scores, ids, groups))
    order = order[run_starts(groups[order], ids[order])]
    order = order[np.lexsort((-scores[order], groups[order]))]
    group_sizes = np.diff(run_starts(groups[order]), append=len(order))
    ranks = concat_ranges(np.zeros_like(group_sizes), group_sizes)
    top_idx = order[ranks < k]
    return groups[top_idx], ids[top_idx], scores[top_idx], ranks[ranks < k]
