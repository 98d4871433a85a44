"""Refreshing environments whose tables are named catalog tables instead of folders of files."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.joins import join_small, small_size
from tidemark.operators import transfer
from tidemark.plans.promotion import count_by
from tidemark.session import in_parallel, materialize
from tidemark.sources import sinks
from tidemark.sources.fleet import STORED_TABLES, CatalogFleet

PROJECT = ["project_id"]


def _target_counts(fleet: CatalogFleet, pairs: DataFrame, column: str) -> DataFrame:
    """The rows that every target has under the tables' names now."""
    def count(name: str) -> DataFrame:
        held = count_by(transfer.side_rows(pairs, fleet.stored(name), "target", PROJECT), PROJECT, "n")
        return pairs.select(*PROJECT).join(held, PROJECT, "left").select(
            *PROJECT, F.lit(name).alias("table_name"), F.coalesce("n", F.lit(0)).alias(column))

    return materialize(reduce(DataFrame.unionByName, [count(n) for n in STORED_TABLES]))


def refresh_catalog_tables(spark: SparkSession, database: str) -> DataFrame:
    """Refresh prod's content from staging in the tables of one database, which keep their names.

    A table's new rows, those of all other environments included, are written
    to a new folder of the database. Once all tables are there, each name is
    pointed at its new folder, so no table is written over while it is read,
    and the old folders remain as a way back. Partitioned tables keep a place
    per partition and are refused before anything is written. Returns the rows
    per project and table before and after.
    """
    fleet = CatalogFleet(spark, database)
    pairs = materialize(transfer.registry_pairs(fleet.registry))
    tables = fleet.stored_tables()
    exported = transfer.exported_tables(tables, "full")
    for name in exported:
        if any(c.isPartition for c in spark.catalog.listColumns(fleet.table_name(STORED_TABLES[name]))):
            raise ValueError(f"{STORED_TABLES[name]} is partitioned; only unpartitioned tables can be refreshed")
    before = _target_counts(fleet, pairs, "rows_before")
    new = transfer.refresh_tables(pairs, {n: tables[n] for n in exported}, PROJECT)
    targets = pairs.select("project_id", F.col("target_env").alias("env"))
    after = {STORED_TABLES[n]: join_small(tables[n], targets, ["project_id", "env"], "left_anti", size=small_size(pairs))
             .unionByName(new[n].select(*tables[n].columns)) for n in exported}
    home = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    written = sinks.write_tables(after, f"{home}/refresh-{uuid.uuid4().hex}")
    for name, path in written.items():
        spark.sql(f"ALTER TABLE {fleet.table_name(name)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(fleet.table_name(name))
    return before.join(_target_counts(CatalogFleet(spark, database), pairs, "rows_after"), [*PROJECT, "table_name"])
