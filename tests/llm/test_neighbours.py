import numpy as np
import pytest

from opsgauge.llm import neighbours
from opsgauge.llm.neighbours import (
    CODE_BITS,
    SUBSTRING_BITS,
    SUBSTRINGS,
    SubstringTables,
    build_index,
    nearest_neighbours,
)
from opsgauge.llm.queries import nearest_embeddings
from tests.llm.corpus import table
from tests.support import values

SCHEMA = "vec_id long, embedding array<float>"


def validate_and_compute_recall(result, vectors, k):
    """Assert that scores are exact and ranks are in order, then return recall@k."""
    ids, embeddings = zip(*values(vectors, "vec_id", "embedding"), strict=True)
    ids, matrix, result_rows = np.array(ids), np.array(embeddings), values(result)
    hits = []
    for query_idx in np.flatnonzero(ids % 20 == 0):
        scores = dict(zip(ids, (matrix * matrix[query_idx]).sum(axis=1), strict=True))
        del scores[ids[query_idx]]
        exact_ranking = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        _, ranks, neighbour_ids, actual_scores = zip(
            *(row for row in result_rows if row[0] == ids[query_idx]), strict=True
        )
        assert ranks == tuple(range(1, k + 1)) and list(neighbour_ids) == [
            vec_id for vec_id in exact_ranking if vec_id in neighbour_ids
        ]
        assert actual_scores == pytest.approx(
            [scores[vec_id] for vec_id in neighbour_ids], rel=1e-12
        )
        hits += [vec_id in neighbour_ids for vec_id in exact_ranking[:k]]
    return np.mean(hits)


def test_probing_finds_every_code_at_each_hamming_distance():
    rng = np.random.default_rng(0)
    bit_flips = (
        rng.random((400, SUBSTRINGS, SUBSTRING_BITS))
        < np.linspace(0, 1, 400)[:, None, None]
    )
    query = rng.integers(2**SUBSTRING_BITS, size=(1, SUBSTRINGS))
    tables = SubstringTables(
        (query ^ bit_flips @ (1 << np.arange(SUBSTRING_BITS))).astype(np.uint16)
    )
    rows_by_radius = [
        sorted(rows)
        for _, rows in tables.shells(query.astype(np.uint16), np.array([CODE_BITS]))
    ]
    assert rows_by_radius == [
        list(np.flatnonzero(bit_flips.sum(axis=(1, 2)) == radius))
        for radius in range(CODE_BITS + 1)
    ]


def test_recall_on_sample_embeddings(spark, sample_archive):
    vectors = spark.read.parquet(f"{sample_archive}/embeddings.parquet")
    assert (
        validate_and_compute_recall(
            nearest_embeddings(spark, sample_archive), vectors, 20
        )
        >= 0.95
    )


def test_recall_across_shards_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(1500, 32)) + 0.5) * rng.lognormal(0, 0.5, (1500, 1))
    matrix[::3] = matrix[0]
    vectors = table(spark, list(enumerate(matrix.tolist())), SCHEMA)
    index = build_index(vectors, sample_rows=300, shard_rows=400)
    assert index.shards == 4 and index.rows.count() == 1500
    result = nearest_neighbours(
        index, vectors.filter("vec_id % 20 = 0"), k=10, block_rows=30
    )
    assert validate_and_compute_recall(result, vectors, 10) >= 0.95


def test_later_waves_search_only_unresolved_queries_and_return_only_better_matches(
    spark, monkeypatch
):
    calls = []
    original_search_wave = neighbours._search_wave

    def spy_search_wave(index, wave, queries, **kwargs):
        matches_df = original_search_wave(index, wave, queries, **kwargs)
        calls.append((list(wave), values(queries, "vec_id"), values(matches_df)))
        return matches_df

    monkeypatch.setattr(neighbours, "_search_wave", spy_search_wave)
    rows = [
        (6, [9.0, 1.0]),
        (5, [8.0, 2.0]),
        (4, [0.0, -3.0]),
        (3, [0.0, 2.0]),
        (2, [0.0, 1.0]),
    ]
    index = build_index(table(spark, rows, SCHEMA), shard_rows=2)
    result = nearest_neighbours(
        index, table(spark, [(10, [1.0, 0.0]), (11, [0.0, 1.0])], SCHEMA), k=1
    )
    assert calls == [
        ([0], [10, 11], [(10, 6, 9.0), (11, 5, 2.0)]),
        ([1, 2], [11], [(11, 3, 2.0)]),
    ]
    assert values(result) == [(10, 1, 6, 9.0), (11, 1, 3, 2.0)]


@pytest.mark.parametrize("shard_rows", [None, 1])
def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark, shard_rows):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_embedding_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (3, [2.0]),
        (3, [2.0]),
        (4, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    rows = [
        (*row, "mine")
        for row in [*valid_embedding_rows, *enumerate(invalid_embeddings, 10)]
    ]
    vectors = table(spark, rows, SCHEMA + ", shard string")
    index = build_index(vectors, shard_rows=shard_rows)
    result = nearest_neighbours(index, vectors.filter("vec_id = 1 OR vec_id >= 10"))
    assert values(result) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]


def test_empty_index_returns_no_rows(spark):
    empty_df = table(spark, [], SCHEMA)
    assert (
        values(
            nearest_neighbours(
                build_index(empty_df), table(spark, [(1, [1.0])], SCHEMA)
            )
        )
        == []
    )
