"""Connectivity and reachability over an edge list with columns ``source`` and ``target``.

Each pass consists of joins and aggregations and is checkpointed to shared storage. A node's neighbours are never
collected into one row, and losing an executor requires recomputing at most the current pass.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgauge.session import materialize, scratch_folder

# Limits shortcut edges to about a million hops.
_MAX_DOUBLINGS = 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected ``component`` id of each ``node`` that has an edge to another node.

    Each pass merges every node into the neighbour with the smallest hash, itself included, and continues on the
    contracted graph. Each pass eliminates a constant fraction of the nodes, so even a chain needs O(log n) passes
    (randomised contraction: Bögeholz, Brand and Todor, "In-database connected component analysis", 2018).
    """
    edges, mappings = _normalize_edges(edges), []
    while not edges.isEmpty():
        mapping = materialize(
            _find_min_hash_neighbours(edges, seed=f"pass {len(mappings)}")
        )
        mappings.append(mapping)
        for endpoint in ("source", "target"):
            edges = (
                edges.join(mapping.toDF(endpoint, "merged"), endpoint)
                .withColumn(endpoint, F.col("merged"))
                .drop("merged")
            )
        edges = _normalize_edges(edges)

    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    for prev_mapping in reversed(mappings):
        joined = prev_mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def nearest_origins(
    edges: DataFrame, origins: DataFrame, plain_passes: int = 16
) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``origin`` (the smallest on ties) and distance in ``hops``.

    Runs a multi-source breadth-first search: each pass writes only improved routes, which form the next frontier.
    After ``plain_passes`` passes, shortcut edges of doubling length are added to speed up long chains. A shortcut
    is weighted by the number of hops it replaces, so it saves passes without changing the result.
    """
    edges = materialize(
        edges.filter("source <> target")
        .select("source", "target", F.lit(1).alias("length"))
        .distinct()
    )
    initial_route = F.struct(F.lit(0).alias("hops"), F.col("node").alias("origin"))
    improved_routes = origins.select("node", initial_route.alias("route")).distinct()
    shortcuts = edges.groupBy("source").agg(
        F.min("target").alias("target"), F.lit(1).alias("length")
    )
    folder = scratch_folder(edges.sparkSession, "routes")
    reader = edges.sparkSession.read.schema(improved_routes.schema)
    for pass_index in count():
        improved_routes.write.parquet(f"{folder}/pass={pass_index}")
        frontier = reader.parquet(f"{folder}/pass={pass_index}")
        known_routes = reader.parquet(folder).drop("pass")
        if frontier.isEmpty():
            return (
                known_routes.groupBy("node")
                .agg(F.min("route").alias("route"))
                .select("node", "route.*")
            )
        if plain_passes <= pass_index < plain_passes + _MAX_DOUBLINGS:
            shortcuts = materialize(_double_strides(shortcuts))
            edges = edges.unionByName(shortcuts)
        improved_routes = _relax_edges(known_routes, frontier, edges)


def _relax_edges(
    known_routes: DataFrame, frontier: DataFrame, edges: DataFrame
) -> DataFrame:
    """Extend the frontier by one edge, and return the routes that improve on every known route to their node.

    The frontier and candidates are materialized so that Spark knows their size and can broadcast them when small,
    avoiding a shuffle of the edges and known routes.
    """
    extended_route = F.struct(
        (F.col("route.hops") + F.col("length")).alias("hops"), "route.origin"
    )
    frontier_edges = frontier.join(edges, F.col("node") == F.col("source"))
    candidates = materialize(
        frontier_edges.groupBy(F.col("target").alias("node")).agg(
            F.min(extended_route).alias("route")
        )
    )
    dominated_routes = (
        known_routes.toDF("node", "known")
        .join(candidates, "node")
        .filter("known <= route")
    )
    return candidates.join(
        dominated_routes.select("node").distinct(), "node", "left_anti"
    )


def _double_strides(shortcuts: DataFrame) -> DataFrame:
    """Combine pairs of consecutive shortcuts. Each node has at most one outgoing shortcut, so the count cannot grow."""
    pairs = shortcuts.toDF("source", "via", "first").join(
        shortcuts.toDF("via", "target", "second"), "via"
    )
    return pairs.filter("source <> target").selectExpr(
        "source", "target", "first + second AS length"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate the edges as undirected, and materialize the result."""
    endpoints = F.least("source", "target").alias("source"), F.greatest(
        "source", "target"
    ).alias("target")
    return materialize(edges.filter("source <> target").select(*endpoints).distinct())


def _find_min_hash_neighbours(edges: DataFrame, seed: str) -> DataFrame:
    def hash_endpoint(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("node"),
        )

    min_endpoint = F.least(hash_endpoint("source"), hash_endpoint("target")).alias(
        "winner"
    )
    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("node"), min_endpoint
    )
    return candidates.groupBy("node").agg(F.min("winner")["node"].alias("component"))
