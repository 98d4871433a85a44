"""Moving rows between environments for many promotion pairs at once.

A pair frame has one row per promotion: identifying columns (``pair_cols``,
such as a request id), ``project_id``, ``source_env`` and ``target_env``.
Rows of either side are attached to their pairs by a join on the
environment; the pair frame is small, so it is broadcast once its size is
checked, and a hot project never lands in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.joins import join_small, small_size
from tidemark.functions.uuids import normalize_uuid
from tidemark.operators.loads import TargetDefinition, judge_rows
from tidemark.operators.policy import USER_REF_COLUMNS, protected_names
from tidemark.operators.scrub import scrub_user_refs
from tidemark.session import materialize

# Per stored table: its key and the uuid columns a load checks.
TABLE_RULES = {
    "posts": TargetDefinition(not_null=("id",), numeric={}, uuid_columns=USER_REF_COLUMNS),
    "posts_translations": TargetDefinition(not_null=("id",), numeric={}, uuid_columns=("image",)),
    "sys_files": TargetDefinition(not_null=("id",), numeric={}, uuid_columns=("uploaded_by",)),
    "sys_users": TargetDefinition(not_null=("id",), numeric={}, uuid_columns=()),
    "sys_settings": TargetDefinition(not_null=("id",), numeric={}, uuid_columns=()),
}


def registry_pairs(registry: DataFrame, source_env: str = "staging", target_env: str = "prod") -> DataFrame:
    """One pair per project registering both environments."""
    s = registry.filter(F.col("env") == source_env).select("project_id")
    t = registry.filter(F.col("env") == target_env).select("project_id")
    return s.join(t, "project_id").select(
        "project_id", F.lit(source_env).alias("source_env"), F.lit(target_env).alias("target_env")
    )


def side_rows(pairs: DataFrame, df: DataFrame, side: str, pair_cols: Sequence[str], size: int | None = None) -> DataFrame:
    """Rows of each pair's source or target environment, tagged with the pair."""
    extra = [c for c in pair_cols if c != "project_id"]
    p = pairs.select(*extra, F.col("project_id").alias("_pp"), F.col(f"{side}_env").alias("_pe"),
                     F.col("target_env").alias("_te"))
    joined = join_small(df, p, (F.col("project_id") == F.col("_pp")) & (F.col("env") == F.col("_pe")),
                        size=small_size(pairs) if size is None else size)
    return joined.drop("_pp", "_pe")


def first_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key, chosen the same way on every run: the least row.

    A first pass over the keys alone finds those that repeat. Only their rows
    are compared whole, and ``min`` of a struct combines before the shuffle;
    all others stay where they are. Rows with a null key part never conflict.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    known = df.select(*key).dropna()
    repeated = materialize(known.groupBy(*key).count().where("count > 1").select(*key, F.lit(True).alias("_repeated")))
    marked = join_small(df, repeated, key, "left")
    chosen = marked.where("_repeated").groupBy(*key).agg(F.min(F.struct(*rest)).alias("_row"))
    flat = chosen.select(*key, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)
    return marked.where("_repeated is null").select(*df.columns).unionByName(flat)


def as_target(rows: DataFrame) -> DataFrame:
    """Rows moved into the pair's target environment."""
    return rows.withColumn("env", F.col("_te")).drop("_te")


def reload_tables(pairs: DataFrame, tables: Mapping[str, DataFrame], export: Sequence[str],
                  pair_cols: Sequence[str], scrub: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Each pair's target after emptying the exported tables and loading the source's rows.

    Exported tables take the source's rows, each id once (and, for names in
    ``scrub``, without user references); every other table keeps the
    target's rows unchanged.
    """
    key = list(pair_cols) + ["id"]
    out = {}
    for name, df in tables.items():
        if name in export:
            loaded = first_per_key(as_target(side_rows(pairs, df, "source", pair_cols)), key)
            out[name] = scrub_user_refs(loaded) if name in scrub else loaded
        else:
            out[name] = side_rows(pairs, df, "target", pair_cols).drop("_te")
    return out


def exported_tables(tables: Mapping[str, DataFrame], mode: str) -> list[str]:
    """The tables that a migration of this mode takes from the source."""
    protected = set(protected_names(mode))
    return [n for n in tables if n not in protected]


def refresh_tables(pairs: DataFrame, tables: Mapping[str, DataFrame], pair_cols: Sequence[str],
                   scrub: bool = False) -> dict[str, DataFrame]:
    """Full mode: posts and translations reloaded, every system table kept."""
    return reload_tables(pairs, tables, exported_tables(tables, "full"), pair_cols, ["posts"] if scrub else ())


def replace_tables(pairs: DataFrame, tables: Mapping[str, DataFrame], pair_cols: Sequence[str]) -> dict[str, DataFrame]:
    """Content mode: every unprotected table recreated from the source."""
    return reload_tables(pairs, tables, exported_tables(tables, "content"), pair_cols)


def content_load(pairs: DataFrame, tables: Mapping[str, DataFrame], pair_cols: Sequence[str],
                 protected: Sequence[str] | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Content mode through a tolerant load: new target tables and the rejects.

    Loaded rows are judged per table: a null id is a null_violation, a
    malformed uuid reference an invalid_value; of the rest each id loads once
    and the other copies are duplicate_key rejects. Protected tables keep
    the target's rows.
    """
    protected = set(protected_names("content") if protected is None else protected)
    key = list(pair_cols) + ["id"]
    out, rejects = {}, []
    for name, df in tables.items():
        if name in protected:
            out[name] = side_rows(pairs, df, "target", pair_cols).drop("_te")
            continue
        rules = TABLE_RULES[name]
        judged = judge_rows(as_target(side_rows(pairs, df, "source", pair_cols)), rules)
        valid = judged.filter(F.col("reason").isNull()).drop("reason")
        accepted = first_per_key(valid, key)
        duplicates = valid.exceptAll(accepted).withColumn("reason", F.lit("duplicate_key"))
        bad = judged.filter(F.col("reason").isNotNull())
        out[name] = accepted.withColumns({c: normalize_uuid(F.col(c)) for c in rules.uuid_columns})
        rejects.append(
            bad.unionByName(duplicates).select(*pair_cols, F.lit(name).alias("table_name"), "id", "reason",
                                               F.to_json(F.struct(*df.columns)).alias("row"))
        )
    reject_frame = rejects[0]
    for r in rejects[1:]:
        reject_frame = reject_frame.unionByName(r)
    return out, reject_frame


def reject_reasons(pairs: DataFrame, tables: Mapping[str, DataFrame], pair_cols: Sequence[str]) -> DataFrame:
    """Per pair, table and reason, how many rows ``content_load`` would reject.

    Only ids and references are read. Copies of an id are added up before the
    shuffle, so a hot project or a much repeated id stays cheap. ``blocks``
    tells whether the reason counts toward a migration's threshold.
    """
    parts = []
    for name in (n for n in tables if n not in protected_names("content")):
        rules = TABLE_RULES[name]
        narrow = tables[name].select("project_id", "env", "id", *rules.uuid_columns)
        judged = judge_rows(side_rows(pairs, narrow, "source", pair_cols), rules)
        per_id = judged.groupBy(*pair_cols, "reason", F.when(F.col("reason").isNull(), F.col("id")).alias("id")).count()
        rejected = F.when(F.col("reason").isNull(), F.col("count") - 1).otherwise(F.col("count"))
        parts.append(
            per_id.groupBy(*pair_cols, F.coalesce("reason", F.lit("duplicate_key")).alias("reason"))
            .agg(F.sum(rejected).alias("rows")).where("rows > 0")
            .select(*pair_cols, F.lit(name).alias("table_name"), "reason", "rows",
                    (F.col("reason") != "duplicate_key").alias("blocks"))
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
