"""Determine which moves in a sequence of conditional state transitions are applied.

A move from A to B is applied only if its key is currently in state A, so each move depends on all earlier ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgauge.operators.ordered import running_min, with_running
from opsgauge.session import materialize

# Keys with up to this many moves are collected into one row and replayed. Longer sequences are resolved across tasks.
MAX_MOVES_PER_ROW = 500


def find_applied_moves(
    moves: DataFrame, max_moves_per_row: int = MAX_MOVES_PER_ROW
) -> DataFrame:
    """Return the ``move_no`` of each applied move.

    ``moves`` has ``key``, ``start`` (the key's initial state), ``source``, ``target`` and a unique ``move_no``
    that defines the order.
    """
    moves = materialize(moves)
    hot_keys = (
        moves.groupBy("key")
        .count()
        .filter(F.col("count") > max_moves_per_row)
        .select("key")
    )
    if hot_keys.isEmpty():
        return _replay_moves(moves)
    hot_keys = materialize(hot_keys)
    regular_moves = moves.join(hot_keys, "key", "left_anti")
    hot_key_moves = moves.join(hot_keys, "key", "left_semi")
    return _replay_moves(regular_moves).unionByName(
        _resolve_by_pointer_jumping(hot_key_moves)
    )


def _replay_moves(moves: DataFrame) -> DataFrame:
    def apply_move(state: Column, move: Column) -> Column:
        next_state = F.struct(
            move["target"].alias("at"),
            F.array_append(state["taken"], move["move_no"]).alias("taken"),
        )
        return F.when(state["at"] == move["source"], next_state).otherwise(state)

    sorted_moves = F.sort_array(F.collect_list(F.struct("move_no", "source", "target")))
    sequences = moves.groupBy("key", "start").agg(sorted_moves.alias("moves"))
    initial_state = F.struct(
        F.col("start").alias("at"), F.array().cast("array<bigint>").alias("taken")
    )
    return sequences.select(
        F.explode(F.aggregate("moves", initial_state, apply_move)["taken"]).alias(
            "move_no"
        )
    )


def _resolve_by_pointer_jumping(moves: DataFrame) -> DataFrame:
    """Traverse each successor chain in O(log n) joins by doubling the jump distance on every iteration."""
    successors = materialize(_find_successors(moves))
    applied_moves = successors.filter(F.isnull("move_no")).select(
        F.col("next").alias("move_no")
    )
    pointers = successors.filter(F.isnotnull("move_no"))
    while True:
        next_moves = materialize(
            applied_moves.join(pointers, "move_no").select(
                F.col("next").alias("move_no")
            )
        )
        if next_moves.isEmpty():
            return applied_moves
        applied_moves = applied_moves.unionByName(next_moves)
        pointers = materialize(
            pointers.toDF("move_no", "via")
            .join(pointers.toDF("via", "next"), "via")
            .drop("via")
        )


def _find_successors(moves: DataFrame) -> DataFrame:
    """Find the next move out of each move's target state, and out of each initial state (null ``move_no``)."""
    state_exits = moves.select(
        "key", F.col("source").alias("place"), "move_no", F.lit(True).alias("departs")
    )
    state_entries = moves.select("key", "target", "move_no", F.lit(False))
    initial_states = moves.select("key", "start", F.lit(None), F.lit(False)).distinct()
    events = state_exits.union(state_entries).union(initial_states)
    next_exit = {"next": running_min(F.when(F.col("departs"), F.col("move_no")))}
    linked_events = with_running(
        events, ["key", "place"], [F.desc("move_no"), "departs"], next_exit
    )
    return linked_events.filter(
        ~F.col("departs") & F.isnotnull("next") & F.isnotnull("place")
    ).select("move_no", "next")
