"""Which tables a migration touches, and which carry user references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.policy import USER_REF_COLUMNS, protected_names, scrub_exempt, system_tables
from tidemark.operators.schema_diff import FleetSchemas, _side
from tidemark.operators.snapshots import SchemaFrames

TABLE_CLASSES = ("protected", "shared", "source_only", "target_only")


def side_tables(fleet: FleetSchemas, snap_col: str) -> DataFrame:
    """Each pair side's tables: its current collections plus every system table."""
    declared = _side(fleet.frames.collections, fleet.pairs, ["project_id"], snap_col, ["collection"])
    system = fleet.pairs.select(
        "project_id", F.explode(F.array(*[F.lit(n) for n in system_tables()])).alias("collection")
    )
    return declared.unionByName(system).distinct()


def table_classes(fleet: FleetSchemas, mode: str = "content") -> DataFrame:
    """Per pair and table of either side: protected, shared, source_only or target_only."""
    protected = list(protected_names(mode))
    src = side_tables(fleet, "source_snapshot").withColumn("_s", F.lit(True))
    tgt = side_tables(fleet, "target_snapshot").withColumn("_t", F.lit(True))
    both = src.join(tgt, ["project_id", "collection"], "full_outer")
    cls = (
        F.when(F.col("collection").isin(*protected), F.lit("protected"))
        .when(F.col("_s") & F.col("_t"), F.lit("shared"))
        .when(F.col("_s"), F.lit("source_only"))
        .otherwise(F.lit("target_only"))
    )
    return both.select("project_id", F.col("collection").alias("table_name"), cls.alias("class"))


def classify_tables(snapshots: DataFrame, mode: str = "content") -> DataFrame:
    """Per project and class, the table names sorted and joined by spaces, and their count.

    A class lists one schema's tables, so the per-group list is bounded by
    the schema, never by data volume.
    """
    fleet = FleetSchemas(snapshots)
    labelled = table_classes(fleet, mode)
    grouped = labelled.groupBy("project_id", "class").agg(
        F.array_join(F.array_sort(F.collect_list("table_name")), " ").alias("tables"),
        F.count(F.lit(1)).alias("n"),
    )
    classes = fleet.pairs.select("project_id", F.explode(F.array(*[F.lit(c) for c in TABLE_CLASSES])).alias("class"))
    out = classes.join(grouped, ["project_id", "class"], "left")
    return out.select("project_id", "class", F.coalesce("tables", F.lit("")).alias("tables"),
                      F.coalesce("n", F.lit(0)).alias("n"))


def find_user_refs(snapshots: DataFrame, columns=USER_REF_COLUMNS) -> DataFrame:
    """Unprotected collections of each current schema with a user reference column."""
    frames = SchemaFrames(snapshots)
    fields = frames.current(frames.latest()).fields
    hits = fields.filter(F.col("field").isin(*columns) & ~F.col("collection").isin(*scrub_exempt()))
    created, updated = columns
    return hits.groupBy("project_id", "env", "collection").agg(
        F.max(F.col("field") == created).alias("has_user_created"),
        F.max(F.col("field") == updated).alias("has_user_updated"),
    )
