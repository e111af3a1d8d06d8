"""Graph algorithms built from joins and aggregations. No task collects a full adjacency list.

Each iteration is materialized to shared storage, so an executor failure recomputes only one.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.operators.joins import join_lookup
from tenderlens.storage.workspace import materialize, stored_result

_STEPS_PER_HASH = 4


def star_edges(members: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) from each `member` to the minimum member of its `group`.

    This gives the same connectivity as all pairs within each group, with one edge per member.
    """
    hubs = members.groupBy("group").agg(F.min("member").alias("b"))
    return join_lookup(members, hubs, "group").select(F.col("member").alias("a"), "b")


@stored_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` in edges (`a`, `b`) with the minimum node of its `component`.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the smallest hash. The graph shrinks by a constant factor per iteration, so
    even a long path takes a logarithmic number of progressively cheaper iterations.
    """
    leader_mappings = []
    for iteration in count():
        edges = materialize(_normalize_edges(edges))
        if leader_mappings and edges.isEmpty():
            break
        # Reuse the seed so a merged node keeps its low hash and absorbs its neighbours next round.
        leader_mappings.append(_elect_leaders(edges, seed=iteration // _STEPS_PER_HASH))
        for endpoint in ("a", "b"):
            joined = join_lookup(
                edges, leader_mappings[-1].withColumnRenamed("node", endpoint), endpoint
            )
            edges = joined.withColumn(endpoint, F.col("leader")).drop("leader")

    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        final_leaders = labels.select(
            F.col("node").alias("leader"), F.col("leader").alias("final")
        )
        labels = join_lookup(leaders, final_leaders, "leader", "left").select(
            "node", F.coalesce("final", "leader").alias("leader")
        )
    labels = materialize(labels)
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return join_lookup(labels, component_ids, "leader").select("node", "component")


@stored_result
def trace_roots(links: DataFrame) -> DataFrame:
    """Find the `root` and `depth` of each `node` in links (`node`, `parent`).

    Uses pointer doubling: every iteration points a node at its ancestor's ancestor. Once an
    iteration resolves no new nodes, the rest lead into a cycle and get a null root and depth.
    """
    ancestor = F.col("ancestor")
    depth = F.col("depth")
    is_rooted = F.col("rooted")
    paths = links.select(
        "node",
        F.col("parent").alias("ancestor"),
        F.lit(1).cast("long").alias("depth"),
        F.lit(False).alias("rooted"),
    )
    unresolved_count, previous_count = None, -1
    while unresolved_count not in (0, previous_count):
        ancestor_lookup = paths.select(
            F.col("node").alias("ancestor"),
            F.struct("ancestor", "depth", "rooted").alias("next"),
        )
        extended_paths = join_lookup(
            paths.filter(~is_rooted), ancestor_lookup, "ancestor", "left"
        ).select(
            "node",
            F.coalesce("next.ancestor", ancestor).alias("ancestor"),
            (depth + F.coalesce("next.depth", F.lit(0))).alias("depth"),
            F.coalesce("next.rooted", F.lit(True)).alias("rooted"),
        )
        paths = materialize(paths.filter(is_rooted).unionByName(extended_paths))
        previous_count = unresolved_count
        unresolved_count = paths.filter(~is_rooted).count()
    return paths.select(
        "node",
        F.when(is_rooted, ancestor).alias("root"),
        F.when(is_rooted, depth).alias("depth"),
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(sort_key("a"), sort_key("b")).alias("first"),
    )
    return candidates.groupBy("node").agg(F.min("first")["node"].alias("leader"))
