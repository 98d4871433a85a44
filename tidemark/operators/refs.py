"""Reference checks: uuid spellings, working and dangling references.

Spark enforces no foreign keys, so references are audited after loading.
Every check first reduces each side to distinct keys with counts, then
joins those aggregates. A hot value or a hot environment is one row by
the time it reaches a shuffle, which keeps the joins small and even.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.uuids import normalize_uuid, uuid_class

ENV = ["project_id", "env"]


@dataclass(frozen=True)
class Relation:
    """A child column that points at a parent key within one environment."""

    table_name: str
    column_name: str
    parent_table: str
    parent_key: str = "id"
    uuid: bool = True


# The relations every environment declares between its stored tables.
STORED_RELATIONS = (
    Relation("posts", "user_created", "sys_users"),
    Relation("posts", "user_updated", "sys_users"),
    Relation("posts_translations", "image", "sys_files"),
    Relation("posts_translations", "posts_id", "posts", uuid=False),
)


def normalize_image(translations: DataFrame) -> DataFrame:
    """Translations with their image text and its canonical uuid."""
    return translations.select(*ENV, "id", "image", normalize_uuid(F.col("image")).alias("image_uuid"))


def uuid_profile(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Counts of null, canonical, fixable and malformed values per environment."""
    cls = uuid_class(F.col(column))
    return df.groupBy(*ENV).agg(
        F.count_if(cls == "null").alias("nulls"),
        F.count_if(cls == "canonical").alias("canonical"),
        F.count_if(cls == "fixable").alias("fixable"),
        F.count_if(cls == "malformed").alias("malformed"),
    ).select(*ENV, F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
             "nulls", "canonical", "fixable", "malformed")


def uuid_format_profile(posts: DataFrame, translations: DataFrame, files: DataFrame) -> DataFrame:
    """Profile every uuid reference column of the stored tables."""
    parts = [
        uuid_profile(posts, "posts", "user_created"),
        uuid_profile(posts, "posts", "user_updated"),
        uuid_profile(translations, "posts_translations", "image"),
        uuid_profile(files, "sys_files", "uploaded_by"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(df: DataFrame, column: str, keys: list[str] = ENV) -> DataFrame:
    """Rows per (keys, normalized value), nulls and malformed values included as null."""
    return df.groupBy(*keys, normalize_uuid(F.col(column)).alias("uuid")).agg(F.count(F.lit(1)).alias("n"))


def key_counts(parents: DataFrame, key: str = "id", keys: list[str] = ENV) -> DataFrame:
    """Parent rows per (keys, normalized key); malformed keys can never match."""
    return (
        parents.select(*keys, normalize_uuid(F.col(key)).alias("uuid"))
        .filter(F.col("uuid").isNotNull())
        .groupBy(*keys, "uuid")
        .agg(F.count(F.lit(1)).alias("parents"))
    )


def working_refs(translations: DataFrame, files: DataFrame) -> DataFrame:
    """Per environment, image references that resolve to a file of the same environment.

    A reference matching several file rows counts once per match.
    """
    refs = value_counts(translations.filter(F.col("image").isNotNull()), "image")
    envs = translations.select(*ENV).distinct()
    matched = refs.filter(F.col("uuid").isNotNull()).join(key_counts(files), ENV + ["uuid"], "inner")
    per_env = matched.groupBy(*ENV).agg(F.sum(F.col("n") * F.col("parents")).alias("working"))
    return envs.join(per_env, ENV, "left").select(*ENV, F.coalesce("working", F.lit(0)).cast("long").alias("working"))


def classify_refs(children: DataFrame, column: str, parents: DataFrame, key: str = "id",
                  child_keys: list[str] = ENV, parent_keys: list[str] | None = None) -> DataFrame:
    """Per child group: rows, nulls, malformed, working and dangling, each row once.

    ``child_keys`` group the output; ``parent_keys`` (default the same names)
    are the columns the parent must share with the child.
    """
    parent_keys = parent_keys or child_keys
    counts = children.groupBy(
        *child_keys,
        F.col(column).isNull().alias("_null"),
        normalize_uuid(F.col(column)).alias("uuid"),
    ).agg(F.count(F.lit(1)).alias("n"))
    known = key_counts(parents, key, parent_keys).select(
        *[F.col(p).alias(c) for p, c in zip(parent_keys, child_keys)], "uuid", F.lit(True).alias("_found")
    )
    joined = counts.join(known, child_keys + ["uuid"], "left")
    n = F.col("n")
    cls = (
        F.when(F.col("_null"), F.lit("nulls"))
        .when(F.col("uuid").isNull(), F.lit("malformed"))
        .when(F.col("_found"), F.lit("working"))
        .otherwise(F.lit("dangling"))
    )
    joined = joined.withColumn("_cls", cls)
    return joined.groupBy(*child_keys).agg(
        F.sum(n).alias("rows"),
        *[F.coalesce(F.sum(F.when(F.col("_cls") == c, n)), F.lit(0)).alias(c)
          for c in ("nulls", "malformed", "working", "dangling")],
    )


def ref_breakdown(translations: DataFrame, files: DataFrame) -> DataFrame:
    """Every image reference per environment as null, malformed, working or dangling."""
    return classify_refs(translations, "image", files).select(
        *ENV, "rows", "nulls", "malformed", "working", "dangling"
    )


def full_mode_broken_images(translations: DataFrame, files: DataFrame,
                            source_env: str = "staging", target_env: str = "prod") -> DataFrame:
    """Source image references classified against the target's files, as full mode leaves them."""
    children = translations.filter(F.col("env") == source_env)
    parents = files.filter(F.col("env") == target_env)
    return classify_refs(children, "image", parents, child_keys=["project_id"]).select(
        "project_id", "rows", "nulls", "malformed", "working", "dangling"
    )


def _dangling_rows(children: DataFrame, rel: Relation, parents: DataFrame) -> DataFrame:
    value = F.col(rel.column_name)
    child = children.filter(value.isNotNull()).select(
        *ENV,
        F.col("id").alias("row_id"),
        value.cast("string").alias("value"),
        # No parent has a malformed value's key. The row's id is in it to spread a frequent one over all tasks.
        (F.coalesce(normalize_uuid(value), F.concat_ws("#", value, "id")) if rel.uuid else value).alias("_key"),
    )
    if rel.uuid:
        keys = parents.select(*ENV, normalize_uuid(F.col(rel.parent_key)).alias("_key"))
    else:
        keys = parents.select(*ENV, F.col(rel.parent_key).alias("_key"))
    keys = keys.filter(F.col("_key").isNotNull()).distinct()
    missing = child.join(keys, ENV + ["_key"], "left_anti")
    return missing.select(
        *ENV, F.lit(rel.table_name).alias("table_name"), F.lit(rel.column_name).alias("column_name"),
        "row_id", "value",
    )


def dangling_refs(tables: dict[str, DataFrame], relations=STORED_RELATIONS) -> DataFrame:
    """Every child row and relation whose non-null value has no parent in its environment."""
    parts = [_dangling_rows(tables[r.table_name], r, tables[r.parent_table]) for r in relations]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_authors(posts: DataFrame, users: DataFrame, source_env: str = "staging",
                    target_env: str = "prod", column: str = "user_created") -> DataFrame:
    """Source authors with no user of that uuid in the target; malformed values left out."""
    authors = value_counts(
        posts.filter((F.col("env") == source_env) & F.col(column).isNotNull()), column, ["project_id"]
    ).filter(F.col("uuid").isNotNull())
    known = key_counts(users.filter(F.col("env") == target_env), "id", ["project_id"]).select("project_id", "uuid")
    return authors.join(known, ["project_id", "uuid"], "left_anti").select(
        "project_id", F.col("uuid").alias("user_id"), F.col("n").alias("posts")
    )


def approx_distinct(df: DataFrame, table_name: str, column: str, rsd: float) -> DataFrame:
    return df.groupBy(*ENV).agg(
        F.approx_count_distinct(normalize_uuid(F.col(column)), rsd).cast("double").alias("distinct_refs")
    ).select(*ENV, F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "distinct_refs")


def approx_distinct_refs(posts: DataFrame, translations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users and files referenced per environment (HyperLogLog++)."""
    parts = [
        approx_distinct(posts, "posts", "user_created", rsd),
        approx_distinct(posts, "posts", "user_updated", rsd),
        approx_distinct(translations, "posts_translations", "image", rsd),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def dangling_ref_counts(tables: dict[str, DataFrame], relations=STORED_RELATIONS) -> DataFrame:
    """Per environment and relation: dangling rows and distinct dangling values.

    The rollup an operator reads before switching reference checks back on;
    it aggregates the row-level audit, so it costs one more partial
    aggregation on top of it.
    """
    rows = dangling_refs(tables, relations)
    return rows.groupBy(*ENV, "table_name", "column_name").agg(
        F.count(F.lit(1)).alias("dangling"), F.countDistinct("value").alias("distinct_values")
    )
