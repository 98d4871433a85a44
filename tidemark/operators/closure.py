"""Transitive dependencies between collections through their relations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.snapshots import SchemaFrames
from tidemark.session import materialize

KEY = ["project_id", "env"]
# Rounds between lineage cuts; each round is one breadth-first level.
CHECKPOINT_EVERY = 4


def dependency_edges(relations: DataFrame) -> DataFrame:
    return relations.filter(F.col("related_collection").isNotNull()).select(
        *KEY, F.col("collection").alias("src"), F.col("related_collection").alias("dst")
    ).distinct()


def transitive_closure(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Every reachable (src, dst) per environment with the fewest edges needed.

    A breadth-first search in rounds: each round extends the newest paths by
    one edge and keeps only pairs not reached before, so the first depth
    recorded is the shortest. Rounds stop when no pair is new; the number of
    rounds is the longest shortest chain, not the size of the fleet. Lineage
    is cut by writing each round to the shared work folder.
    """
    edges = materialize(edges)
    reached = materialize(edges.select(*KEY, "src", "dst", F.lit(1).alias("depth")))
    frontier = reached
    rounds = 1
    step = edges.select(*KEY, F.col("src").alias("_mid"), F.col("dst").alias("_next"))
    while max_rounds is None or rounds < max_rounds:
        grown = frontier.join(step, (frontier["project_id"] == step["project_id"]) & (frontier["env"] == step["env"])
                              & (frontier["dst"] == step["_mid"])).select(
            frontier["project_id"], frontier["env"], frontier["src"], step["_next"].alias("dst"),
            (frontier["depth"] + 1).alias("depth"),
        ).distinct()
        fresh = grown.join(reached.select(*KEY, "src", "dst"), KEY + ["src", "dst"], "left_anti")
        fresh = materialize(fresh)
        if fresh.isEmpty():
            break
        reached = reached.unionByName(fresh)
        rounds += 1
        if rounds % CHECKPOINT_EVERY == 0:
            reached = materialize(reached)
        frontier = fresh
    return reached


def reference_closure(snapshots: DataFrame) -> DataFrame:
    frames = SchemaFrames(snapshots)
    relations = frames.current(frames.latest()).relations
    closure = transitive_closure(dependency_edges(relations))
    return closure.select(*KEY, F.col("src").alias("collection"), F.col("dst").alias("depends_on"),
                          F.col("depth").cast("int").alias("depth"))
