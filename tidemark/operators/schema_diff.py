"""Schema diffs between snapshots, for any number of pairs in one job.

A pair names a source and a target snapshot plus the columns that identify
it (a project, a request, a target environment). The diff lists what to
add, drop or alter so the target's schema matches the source's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.policy import SYSTEM_PREFIX
from tidemark.operators.snapshots import FIELD_ATTRS, SchemaFrames

RELATION_ATTRS = ("related_collection", "related_field")
DIFF_COLUMNS = ("kind", "collection", "field", "change", "before", "after")


def _side(frame: DataFrame, pairs: DataFrame, pair_cols: list[str], snap_col: str, cols: Sequence[str]) -> DataFrame:
    p = pairs.select(*pair_cols, F.col(snap_col).alias("_snap"))
    f = frame.select(F.col("snapshot_id").alias("_snap"), *cols)
    return f.join(p, "_snap").select(*pair_cols, *cols)


def _attrs(prefix: str, attrs: Sequence[str]) -> Column:
    return F.struct(*[F.col(f"{prefix}{a}").alias(a) for a in attrs])


def _same(attrs: Sequence[str]) -> Column:
    eq = F.lit(True)
    for a in attrs:
        eq = eq & F.col(f"s_{a}").eqNullSafe(F.col(f"t_{a}"))
    return eq


def _keyed_diff(src: DataFrame, tgt: DataFrame, pair_cols: list[str], keys: list[str], attrs: Sequence[str],
                kind: str) -> DataFrame:
    s = src.select(*pair_cols, *keys, *[F.col(a).alias(f"s_{a}") for a in attrs], F.lit(True).alias("_s"))
    t = tgt.select(*pair_cols, *keys, *[F.col(a).alias(f"t_{a}") for a in attrs], F.lit(True).alias("_t"))
    j = s.join(t, pair_cols + keys, "full_outer")
    change = (
        F.when(F.col("_t").isNull(), F.lit("add"))
        .when(F.col("_s").isNull(), F.lit("drop"))
        .when(~_same(attrs), F.lit("alter"))
    )
    opts = {"ignoreNullFields": "false"}
    # An entry without attributes is described by its name.
    before = F.when(F.col("_t").isNotNull(), F.to_json(_attrs("t_", attrs) if attrs else F.struct(*keys), opts))
    after = F.when(F.col("_s").isNotNull(), F.to_json(_attrs("s_", attrs) if attrs else F.struct(*keys), opts))
    field = F.col("field") if "field" in keys else F.lit(None).cast("string")
    return j.select(
        *pair_cols, F.lit(kind).alias("kind"), "collection", field.alias("field"), change.alias("change"),
        before.alias("before"), after.alias("after"),
    ).filter(F.col("change").isNotNull())


def diff_pairs(frames: SchemaFrames, pairs: DataFrame, pair_cols: Sequence[str], source_col: str = "source_snapshot",
               target_col: str = "target_snapshot", include_system: bool = False,
               prefix: str = SYSTEM_PREFIX) -> DataFrame:
    """Every change per pair: kinds collections, fields and relations.

    Fields compare on every declared attribute except ordinal, null equal to
    null; relations on their target collection and column. System
    collections are left out unless ``include_system``.
    """
    pair_cols = list(pair_cols)

    def sided(frame: DataFrame, cols: Sequence[str]):
        if not include_system:
            frame = frame.filter(~F.col("collection").startswith(prefix))
        return (_side(frame, pairs, pair_cols, source_col, cols), _side(frame, pairs, pair_cols, target_col, cols))

    cs, ct = sided(frames.collections, ["collection"])
    fs, ft = sided(frames.fields, ["collection", "field", *FIELD_ATTRS])
    rs, rt = sided(frames.relations, ["collection", "field", *RELATION_ATTRS])
    return (
        _keyed_diff(cs, ct, pair_cols, ["collection"], (), "collections")
        .unionByName(_keyed_diff(fs, ft, pair_cols, ["collection", "field"], FIELD_ATTRS, "fields"))
        .unionByName(_keyed_diff(rs, rt, pair_cols, ["collection", "field"], RELATION_ATTRS, "relations"))
    )


def env_pairs(latest: DataFrame, source_env: str = "staging", target_env: str | None = "prod") -> DataFrame:
    """Pairs of current snapshots within each project: source env against target env(s).

    With ``target_env`` None every other environment of the project is a target.
    """
    src = latest.filter(F.col("env") == source_env).select("project_id", F.col("snapshot_id").alias("source_snapshot"))
    tgt = latest.filter(F.col("env") != source_env) if target_env is None else latest.filter(F.col("env") == target_env)
    tgt = tgt.select("project_id", F.col("env").alias("target_env"), F.col("snapshot_id").alias("target_snapshot"))
    return src.join(tgt, "project_id")


def summarize(diff: DataFrame, pairs: DataFrame, pair_cols: Sequence[str]) -> DataFrame:
    """Changes per kind for every pair, zero for an identical pair."""
    pair_cols = list(pair_cols)
    kind = F.col("kind")
    counts = diff.groupBy(*pair_cols).agg(
        F.count_if(kind == "collections").alias("collections"),
        F.count_if(kind == "fields").alias("fields"),
        F.count_if(kind == "relations").alias("relations"),
    )
    out = pairs.select(*pair_cols).distinct().join(counts, pair_cols, "left").fillna(
        0, subset=["collections", "fields", "relations"]
    )
    total = F.col("collections") + F.col("fields") + F.col("relations")
    return out.select(*pair_cols, "collections", "fields", "relations", total.alias("total"),
                      (total == 0).alias("identical"))


class FleetSchemas:
    """Current schemas of the fleet and the staging-to-prod pairs, built once per job."""

    def __init__(self, snapshots: DataFrame, source_env: str = "staging", target_env: str | None = "prod"):
        self.frames = SchemaFrames(snapshots)
        self.latest = self.frames.latest()
        self.pairs = env_pairs(self.latest, source_env, target_env)

    def diff(self, pair_cols: Sequence[str] = ("project_id",)) -> DataFrame:
        return diff_pairs(self.frames, self.pairs, pair_cols)


def schema_diff(snapshots: DataFrame) -> DataFrame:
    """Per project, what to change so prod's schema matches staging's."""
    fleet = FleetSchemas(snapshots)
    return fleet.diff().select("project_id", *DIFF_COLUMNS)


def diff_summary(snapshots: DataFrame) -> DataFrame:
    fleet = FleetSchemas(snapshots)
    return summarize(fleet.diff(), fleet.pairs, ["project_id"])


def fleet_diff_summary(snapshots: DataFrame, source_env: str = "staging") -> DataFrame:
    """Staging against every other environment of its project, in one job."""
    fleet = FleetSchemas(snapshots, source_env, None)
    cols = ["project_id", "target_env"]
    return summarize(diff_pairs(fleet.frames, fleet.pairs, cols), fleet.pairs, cols)


def snapshot_drift_history(snapshots: DataFrame) -> DataFrame:
    """Changes between consecutive usable snapshots of each environment."""
    frames = SchemaFrames(snapshots)
    usable = frames.parsed.filter("usable").select("project_id", "env", "snapshot_id", "taken_at")
    order = Window.partitionBy("project_id", "env").orderBy("taken_at", "snapshot_id")
    pairs = usable.withColumn("previous_snapshot_id", F.lag("snapshot_id").over(order)).filter(
        F.col("previous_snapshot_id").isNotNull()
    )
    cols = ["project_id", "env", "snapshot_id", "previous_snapshot_id"]
    pairs = pairs.select(*cols, F.col("snapshot_id").alias("source_snapshot"),
                         F.col("previous_snapshot_id").alias("target_snapshot"))
    diff = diff_pairs(frames, pairs, cols, include_system=True)
    kind, change = F.col("kind"), F.col("change")
    counts = diff.groupBy(*cols).agg(
        F.count_if((kind == "fields") & (change == "add")).alias("fields_added"),
        F.count_if((kind == "fields") & (change == "drop")).alias("fields_dropped"),
        F.count_if((kind == "fields") & (change == "alter")).alias("fields_altered"),
        F.count_if((kind == "collections") & (change == "add")).alias("collections_added"),
        F.count_if((kind == "collections") & (change == "drop")).alias("collections_dropped"),
        F.count_if(kind == "relations").alias("relations_changed"),
    )
    names = ["fields_added", "fields_dropped", "fields_altered", "collections_added", "collections_dropped",
             "relations_changed"]
    return pairs.select(*cols).join(counts, cols, "left").fillna(0, subset=names).select(*cols, *names)


def schema_signature(frames: SchemaFrames) -> DataFrame:
    """A digest per snapshot that is equal exactly when two schemas diff empty.

    Each entry is the JSON of what the diff compares; entries are sorted, so
    the digest ignores declaration order. One snapshot's entries are bounded
    by its document, never by the fleet.
    """
    opts = {"ignoreNullFields": "false"}
    entries = (
        frames.collections.select("snapshot_id", F.to_json(F.struct(F.lit("c").alias("k"), "collection"), opts).alias("e"))
        .unionByName(frames.fields.select(
            "snapshot_id",
            F.to_json(F.struct(F.lit("f").alias("k"), "collection", "field", *FIELD_ATTRS), opts).alias("e")))
        .unionByName(frames.relations.select(
            "snapshot_id",
            F.to_json(F.struct(F.lit("r").alias("k"), "collection", "field", *RELATION_ATTRS), opts).alias("e")))
    )
    return entries.groupBy("snapshot_id").agg(
        F.sha2(F.array_join(F.array_sort(F.collect_list("e")), "\n"), 256).alias("signature")
    )


def identical_schema_groups(snapshots: DataFrame) -> DataFrame:
    """Environments across the fleet grouped by identical current schemas."""
    all_frames = SchemaFrames(snapshots)
    latest = all_frames.latest()
    frames = all_frames.current(latest)
    sig = latest.select("project_id", "env", "snapshot_id").join(schema_signature(frames), "snapshot_id", "left")
    sig = sig.withColumn("signature", F.coalesce("signature", F.lit("")))
    key = F.concat(F.lit("p"), F.col("project_id").cast("string"), F.lit("/"), F.col("env"))
    groups = sig.groupBy("signature").agg(F.count(F.lit(1)).alias("group_size"), F.min(key).alias("group_leader"))
    return sig.join(groups, "signature").select("project_id", "env", "group_size", "group_leader")
