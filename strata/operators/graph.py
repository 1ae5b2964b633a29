"""Iterative graph operators on DataFrames.

All run a loop of joins and aggregations until a round changes nothing. Each round's small result (labels per node, newly reached
groups) is written once with a reliable ``checkpoint()`` into the cluster's
checkpoint folder, so the convergence check does not recompute the round and a
lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_dir, materialize

_CHECKPOINT_EVERY = 4


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    if round_no % _CHECKPOINT_EVERY == 0:
        checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node with an edge: the smallest id that its links reach, itself included.

    ``edges`` has two columns of one orderable type, read as undirected links; loops and nulls are ignored.
    Each pass offers every node, and the node that it points to, the smallest grandparent among its
    neighbours. Trees of pointers merge and halve in depth at once, so that long chains take few passes.
    It ends when a pass changes nothing.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    links = edges.where(a != b).select(F.explode(F.array(
        F.struct(a.alias("id"), b.alias("other")), F.struct(b.alias("id"), a.alias("other")))).alias("link"))
    links = materialize(links.select("link.*").distinct())
    known = materialize(links.groupBy("id").agg(F.least("id", F.min("other")).alias("parent")))
    while True:
        above = known.select(F.col("id").alias("parent"), F.col("parent").alias("top"))
        tops = known.join(above, "parent")
        far = tops.select(F.col("id").alias("other"), F.col("top").alias("offer"))
        # The old parent rides along to tell whether anything changed.
        offers = links.join(far, "other").groupBy("id").agg(F.min("offer").alias("offer")).join(tops, "id").select(
            F.explode(F.array(
                F.struct("id", F.least("offer", "top").alias("parent"), F.col("parent").alias("old")),
                F.struct(F.col("parent").alias("id"), F.least("offer", "top").alias("parent"),
                         F.lit(None).alias("old")))).alias("o")).select("o.*")
        known = materialize(offers.groupBy("id").agg(F.min("parent").alias("parent"), F.max("old").alias("old")))
        if known.where(F.col("parent") != F.col("old")).isEmpty():
            return known.select("id", F.col("parent").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label per node: the smallest real node id of its component.

    ``nodes``: ``id string, real boolean`` (virtual nodes, such as a shared
    parent station, link real nodes without emitting all pairs between them
    and are never chosen as a label). ``edges``: ``src, dst`` (undirected).
    Returns ``id, component`` for every node.
    """
    # A mark in front orders real ids before virtual ones, so a component takes its smallest real id.
    marked = nodes.select("id", F.concat(F.when(F.col("real"), "0").otherwise("1"), "id").alias("mark"))
    links = edges.join(marked.select(F.col("id").alias("src"), F.col("mark").alias("a")), "src").join(
        marked.select(F.col("id").alias("dst"), F.col("mark").alias("b")), "dst").select("a", "b")
    found = smallest_reachable(links).select(F.col("id").alias("mark"), "component")
    return marked.join(found, "mark", "left").select(
        "id", F.substring(F.coalesce("component", "mark"), 2, 2**31 - 1).alias("component"))


def fewest_rides(stop_times: DataFrame, zero_cost_groups: DataFrame, origin_group) -> DataFrame:
    """Least number of vehicle rides from the origin to every reachable group of stops.

    ``stop_times``: ``trip_id, stop_sequence, grp`` (the stop's zero-cost group,
    e.g. its transfer cluster). A ride boards a trip at any visited group and
    alights at any later stop of that trip. Each round boards every trip at
    its earliest frontier stop and takes all later stops, which is linear in
    the trips touched; no stop pairs are formed. Returns ``grp, rides``.
    """
    st = materialize(stop_times.where(F.col("stop_sequence").isNotNull()))
    visited = materialize(zero_cost_groups.where(F.col("grp") == origin_group).select("grp").distinct()
                          .withColumn("rides", F.lit(0)))
    frontier = visited.select("grp")
    rides = 0
    while True:
        boards = st.join(frontier, "grp").groupBy("trip_id").agg(F.min("stop_sequence").alias("board"))
        reached = st.join(boards, "trip_id").where(F.col("stop_sequence") > F.col("board")).select("grp").distinct()
        new = materialize(reached.join(visited, "grp", "left_anti"))
        if new.limit(1).count() == 0:
            break
        rides += 1
        visited = _cut(visited.unionByName(new.withColumn("rides", F.lit(rides))), rides)
        frontier = new
    return visited
