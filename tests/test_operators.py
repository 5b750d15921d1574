"""Test operators against brute-force results on skewed data where a hot key spans several partitions."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from math import prod

import pytest
from pyspark.sql import functions as F

from opsgauge.operators import paging
from opsgauge.operators.chains import find_applied_moves
from opsgauge.operators.documents import build_document
from opsgauge.operators.graph import connected_components, nearest_origins
from opsgauge.operators.itemsets import frequent_itemsets
from opsgauge.operators.medians import exact_medians
from opsgauge.operators.ordered import (
    with_row_number,
    with_row_number_per_key,
    running_max,
    running_sum,
    top_n,
    with_running,
)
from opsgauge.session import create_local_dataframe
from tests.support import collect_single_row, values


@pytest.fixture
def readings():
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["a", "b", "z", None]
    amounts = [None, None, *range(-3, 9)]
    return [
        {"key": rng.choice(keys), "n": n, "amount": rng.choice(amounts)}
        for n in range(300)
    ]


def make_readings_df(spark, readings):
    return create_local_dataframe(
        spark, readings, "key string, n int, amount int"
    ).repartition(3)


def make_edges_df(spark, edges):
    return create_local_dataframe(
        spark,
        [{"source": src, "target": dst} for src, dst in edges],
        "source string, target string",
    )


def test_row_numbers_are_global_across_partitions(spark, many_slices, readings):
    expected = sorted(
        readings, key=lambda r: (r["amount"] is None, -(r["amount"] or 0), r["n"])
    )
    ranked_df = with_row_number(
        make_readings_df(spark, readings), [F.desc("amount"), "n"]
    )
    assert values(ranked_df, "rank_no", "n") == [
        (rank, r["n"]) for rank, r in enumerate(expected, start=1)
    ]


def test_rows_are_numbered_per_key(spark, many_slices, readings):
    group_sizes = Counter(r["key"] for r in readings)
    row_numbers = Counter()
    expected = []
    for r in readings:
        row_numbers[r["key"]] += 1
        expected.append((r["n"], row_numbers[r["key"]], group_sizes[r["key"]]))
    assert (
        values(
            with_row_number_per_key(
                make_readings_df(spark, readings), "key", ["n"], "size"
            ),
            "n",
            "rank_no",
            "size",
        )
        == expected
    )


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_span_partitions(
    spark, many_slices, readings, include_current
):
    expected = []
    for r in readings:
        window_rows = readings[: r["n"] + include_current]
        amounts = [
            row["amount"]
            for row in window_rows
            if row["key"] == r["key"] and row["amount"] is not None
        ]
        expected.append(
            (r["n"], sum(amounts) if amounts else None, max(amounts, default=None))
        )
    aggregates = {"sum": running_sum("amount"), "max": running_max("amount")}
    result_df = with_running(
        make_readings_df(spark, readings), ["key"], ["n"], aggregates, include_current
    )
    assert len(result_df.inputFiles()) > 4
    assert values(result_df, "n", "sum", "max") == expected


def test_medians_are_exact(spark, many_slices, readings):
    readings += [
        {"key": "even", "amount": 1},
        {"key": "even", "amount": 2},
        {"key": "unpaid"},
    ]
    amounts_by_key = defaultdict(list)
    for r in readings:
        if r.get("amount") is not None:
            amounts_by_key[r["key"]].append(r["amount"])
    medians = dict(
        values(exact_medians(make_readings_df(spark, readings), "key", "amount"))
    )
    assert medians == {
        key: statistics.median(amounts) for key, amounts in amounts_by_key.items()
    }


@pytest.mark.parametrize("max_top_rows", [1_000, 10])
def test_shallow_and_deep_pagination_return_same_rows(spark, monkeypatch, max_top_rows):
    monkeypatch.setattr(paging, "MAX_TOP_ROWS", max_top_rows)
    assert values(
        paging.get_page(spark.range(51), [F.desc("id")], page=2, size=25)
    ) == [(51, 0)]
    with pytest.raises(ValueError, match="no page"):
        paging.get_page(spark.range(51), ["id"], page=-1, size=25)


def test_build_document_preserves_order_and_empty_lists(spark):
    numbers_df = spark.range(5)
    sections = {
        "best": top_n(numbers_df, [F.desc("id")], 2),
        "none": top_n(numbers_df, ["id"], 0),
        "all": numbers_df.groupBy().count(),
    }
    assert collect_single_row(build_document(sections)) == {
        "best": [(1, 4), (2, 3)],
        "none": [],
        "all": (5,),
    }


@pytest.mark.parametrize("max_moves_per_row", [500, 12])
def test_applied_moves_match_sequential_replay(spark, many_slices, max_moves_per_row):
    rng = random.Random(5)
    initial_states = {"hot": "A", "warm": "B", "cold": "C", "nowhere": None}
    keys = rng.choices(list(initial_states), [20, 4, 1, 3], k=160)
    moves = [
        {
            "key": key,
            "start": initial_states[key],
            "source": rng.choice("ABC"),
            "target": rng.choice("ABC"),
            "move_no": n,
        }
        for n, key in enumerate(keys)
    ]
    current_states = dict(initial_states)
    expected = []
    for move in moves:
        if current_states[move["key"]] == move["source"]:
            current_states[move["key"]] = move["target"]
            expected.append(move["move_no"])
    moves_df = create_local_dataframe(
        spark,
        moves,
        "key string, start string, source string, target string, move_no bigint",
    )
    assert (
        values(find_applied_moves(moves_df, max_moves_per_row), "move_no") == expected
    )


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = [f"c{n:03d}" for n in range(150)]
    spokes = [f"s{n}" for n in range(80)]
    edges = [*pairwise(chain), *(("hub", spoke) for spoke in spokes)]
    edges += [("x", "y"), ("y", "x"), ("loop", "loop"), ("x", None)]
    nodes_by_component = defaultdict(set)
    for node, component in values(connected_components(make_edges_df(spark, edges))):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {"x", "y"},
        {"hub", *spokes},
        set(chain),
    ]


def test_nearest_origins_use_directed_shortest_paths_and_break_ties_by_min_origin(
    spark,
):
    edges = [("b", "m"), ("a", "m"), ("a", "x"), ("x", "y"), ("b", "y")]
    edges += [("y", "z"), ("z", "a"), ("in", "a"), ("z", None)]
    origins_df = create_local_dataframe(
        spark, [{"node": node} for node in ("b", "a", "a", "alone")], "node string"
    )
    assert values(nearest_origins(make_edges_df(spark, edges), origins_df)) == [
        ("a", 0, "a"),
        ("alone", 0, "alone"),
        ("b", 0, "b"),
        ("m", 1, "a"),
        ("x", 1, "a"),
        ("y", 1, "b"),
        ("z", 2, "b"),
    ]


def test_shortcut_edges_preserve_shortest_paths_on_long_chain(spark):
    chain = [f"n{n:04d}" for n in range(1000)]
    # Shortcut edges follow the chain, but the bypass is the shorter path. The chain also ends in a cycle.
    edges = [
        *pairwise(chain),
        *pairwise(["n0003", "x1", "x2", "x3", "x4", "n0400"]),
        ("n0999", "n0500"),
    ]
    expected = {node: (0, node) for node in ("n0000", "n0700")}
    for hops in range(1, len(chain)):
        frontier = [
            (expected[src][1], dst)
            for src, dst in edges
            if src in expected and dst not in expected
        ]
        expected |= {
            node: (hops, origin) for origin, node in sorted(frontier, reverse=True)
        }
    origins_df = create_local_dataframe(
        spark, [{"node": "n0000"}, {"node": "n0700"}], "node string"
    )
    result_df = nearest_origins(make_edges_df(spark, edges), origins_df, plain_passes=1)
    assert {
        node: (hops, origin) for node, hops, origin in values(result_df)
    } == expected


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(9)
    baskets = [
        rng.choices("abcdefgh", [9, 7, 5, 4, 3, 2, 1, 0.2], k=rng.randint(1, 6))
        for _ in range(100)
    ]
    counts = Counter(
        s
        for basket in baskets
        for size in (1, 2, 3)
        for s in combinations(sorted(set(basket)), size)
    )
    basket_items = [
        {"b": n, "i": item} for n, items in enumerate(baskets) for item in items
    ]
    items_df = create_local_dataframe(spark, basket_items, "b int, i string")
    itemsets = {
        tuple(r.items): r
        for r in frequent_itemsets(
            items_df, ["b"], "i", support=0.07, max_size=3
        ).collect()
    }
    assert {s: r.baskets for s, r in itemsets.items()} == {
        s: n for s, n in counts.items() if len(s) > 1 and n >= 7
    }
    for items, row in itemsets.items():
        assert row.lift == pytest.approx(
            row.support / prod(counts[item,] / 100 for item in items)
        )
