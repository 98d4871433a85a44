"""The order in which an environment's tables load while foreign-key checks stay on."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.closure import KEY, dependency_edges
from tidemark.operators.snapshots import SchemaFrames

ORDER_SCHEMA = "project_id long, env string, collection string, wave int, cyclic boolean"


def load_waves(parents: Mapping[str, Iterable[str]]) -> dict[str, tuple[int, bool]]:
    """Each table's wave and whether it lies on a cycle.

    ``parents`` names for every table those it points at. Tables on a common
    cycle share a wave. A depth-first walk closes such a group only after all
    groups that it points at, so their waves are known by then.
    """
    found: dict[str, int] = {}
    low: dict[str, int] = {}
    waves: dict[str, tuple[int, bool]] = {}
    open_tables: list[str] = []
    for start in parents:
        if start in found:
            continue
        walk = [(start, iter(parents[start]))]
        found[start] = low[start] = len(found)
        open_tables.append(start)
        while walk:
            table, rest = walk[-1]
            nearest = next(rest, None)
            if nearest is None:
                walk.pop()
                if walk:
                    low[walk[-1][0]] = min(low[walk[-1][0]], low[table])
                if low[table] == found[table]:
                    at = open_tables.index(table)
                    group, open_tables = open_tables[at:], open_tables[:at]
                    outside = [waves[p][0] for t in group for p in parents[t] if p in waves]
                    waves.update(dict.fromkeys(group, (1 + max(outside, default=0), len(group) > 1)))
            elif nearest not in found:
                found[nearest] = low[nearest] = len(found)
                open_tables.append(nearest)
                walk.append((nearest, iter(parents[nearest])))
            elif nearest not in waves:
                low[table] = min(low[table], found[nearest])
    return waves


def _order(rows: pd.DataFrame) -> pd.DataFrame:
    parents: dict[str, list[str]] = {}
    for table, parent in zip(rows["collection"], rows["parent"]):
        own = parents.setdefault(table, [])
        if pd.notna(parent) and parent != table:
            own.append(parent)
            parents.setdefault(parent, [])
    waves = load_waves(parents)
    return pd.DataFrame({
        "project_id": rows["project_id"].iloc[0], "env": rows["env"].iloc[0], "collection": list(waves),
        "wave": [w for w, _ in waves.values()], "cyclic": [c for _, c in waves.values()]})


def load_order(snapshots: DataFrame) -> DataFrame:
    """Every collection of each environment with its wave: parents load before children, cycles together.

    One task orders one environment, whose names all come from a single
    snapshot document.
    """
    frames = SchemaFrames(snapshots)
    now = frames.current(frames.latest())
    relations = dependency_edges(now.relations).select(*KEY, F.col("src").alias("collection"), F.col("dst").alias("parent"))
    named = now.collections.select(*KEY, "collection", F.lit(None).cast("string").alias("parent"))
    return relations.unionByName(named).groupBy(*KEY).applyInPandas(_order, ORDER_SCHEMA)
