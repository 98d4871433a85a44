"""Schema snapshots: validation, the current schema, and flat schema frames.

Each snapshot is one document row. Its collections, fields and relations
are exploded into long frames keyed by ``snapshot_id``; every later step
(diffing, grouping, closure) works on those frames for the whole fleet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import in_parallel, materialize
from tidemark.functions.docs import clean_text, has_key, is_json_false_or_null, is_object, json_text, vget

SNAPSHOT_KEY = ["snapshot_id", "project_id", "env"]
FIELD_ATTRS = ("type", "data_type", "nullable", "is_key", "default_value", "numeric_precision",
               "numeric_scale", "max_length")


# Closes the list that a document is parsed in; no document holds it.
LIST_END = "end of the document"


def sole_value(text: Column) -> Column:
    """The JSON value that a text consists of; null if anything but white space follows it.

    The parser stops after a value, so the text is read as the first of two list
    elements. Text that ends the list early, or adds elements, leaves the
    second one different.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{LIST_END}"]')))
    alone = vget(listed, "$[1]", "string").eqNullSafe(F.lit(LIST_END)) & vget(listed, "$[2]").isNull()
    return F.when(alone, vget(listed, "$[0]"))


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Validation flags per snapshot, plus the unwrapped document as a variant.

    Each step is its own projection over the previous one, so the text is
    cleaned and parsed once and the ``data`` member extracted once per row.
    """
    text = snapshots.select("snapshot_id", "project_id", "env", "taken_at", clean_text(F.col("doc")).alias("_text"))
    parsed = text.select("snapshot_id", "project_id", "env", "taken_at",
                         F.when(F.col("_text").startswith("{"), sole_value(F.col("_text"))).alias("_obj"))
    parsed = parsed.select("*", vget(F.col("_obj"), "$.data").alias("_data"))
    data = F.col("_data")
    wrapped = F.coalesce(data.isNotNull() & ~is_json_false_or_null(data), F.lit(False))
    parsed = parsed.select("snapshot_id", "project_id", "env", "taken_at", "_obj", wrapped.alias("wrapped"),
                           F.when(wrapped, data).otherwise(F.col("_obj")).alias("document"))
    valid = F.col("_obj").isNotNull() & (~F.col("wrapped") | is_object(F.col("document")))
    parsed = parsed.select("snapshot_id", "project_id", "env", "taken_at", "wrapped", "document", valid.alias("valid"))
    flags = {f"has_{k}": F.col("valid") & has_key(F.col("document"), k) for k in ("version", "server", "vendor")}
    parsed = parsed.withColumns(flags).withColumn("wrapped", F.col("valid") & F.col("wrapped"))
    usable = F.col("valid") & F.col("has_version") & F.col("has_server") & F.col("has_vendor")
    return parsed.withColumn("usable", usable)


def parsed_once(snapshots: DataFrame) -> DataFrame:
    """The parsed snapshots, written once to the shared work folder.

    Every frame of a job (current schema, collections, fields, relations)
    reads this copy instead of parsing each document again. Documents are large
    to parse but small on storage, so they are dealt out to all cores first.
    """
    cores = snapshots.sparkSession.sparkContext.defaultParallelism
    return materialize(parse_snapshots(snapshots.repartition(2 * cores)))


def validate_snapshots(snapshots: DataFrame) -> DataFrame:
    return parse_snapshots(snapshots).select(
        "snapshot_id", "project_id", "env", "taken_at", "valid", "wrapped",
        "has_version", "has_server", "has_vendor", "usable",
    )


def usable_documents(snapshots: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    parsed = parsed_once(snapshots) if parsed is None else parsed
    return parsed.filter("usable").select("snapshot_id", "project_id", "env", "taken_at", "document")


def latest_snapshot(snapshots: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """The newest usable snapshot per environment (ties: greatest snapshot_id)."""
    parsed = parse_snapshots(snapshots) if parsed is None else parsed
    flags = parsed.select("project_id", "env", "snapshot_id", "taken_at", "usable")
    chosen = flags.groupBy("project_id", "env").agg(
        F.max(F.when(F.col("usable"), F.struct("taken_at", "snapshot_id"))).alias("_chosen"),
        F.count(F.lit(1)).alias("snapshots"),
    ).filter(F.col("_chosen").isNotNull())
    newer = flags.join(chosen.select("project_id", "env", "_chosen"), ["project_id", "env"]).groupBy(
        "project_id", "env"
    ).agg(F.count_if(~F.col("usable") & (F.col("taken_at") > F.col("_chosen.taken_at"))).alias("unusable_newer"))
    return chosen.join(newer, ["project_id", "env"]).select(
        "project_id", "env",
        F.col("_chosen.snapshot_id").alias("snapshot_id"),
        F.col("_chosen.taken_at").alias("taken_at"),
        "snapshots", "unusable_newer",
    )


def snapshot_health(registry: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per registered environment: snapshot counts, current schema time, newest broken."""
    flags = parse_snapshots(snapshots).select("project_id", "env", "snapshot_id", "taken_at", "usable")
    per_env = flags.groupBy("project_id", "env").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if("usable").alias("usable"),
        F.max(F.when(F.col("usable"), F.struct("taken_at", "snapshot_id"))).alias("_chosen"),
        F.max(F.struct("taken_at", "snapshot_id", "usable")).alias("_newest"),
    )
    out = registry.select("project_id", "env").join(per_env, ["project_id", "env"], "left")
    return out.select(
        "project_id", "env",
        F.coalesce("snapshots", F.lit(0)).alias("snapshots"),
        F.coalesce("usable", F.lit(0)).alias("usable"),
        F.col("_chosen.taken_at").alias("latest_usable"),
        (~F.col("_newest.usable")).alias("newest_broken"),
    )


def _elements(docs: DataFrame, key: str) -> DataFrame:
    arr = F.try_variant_get(F.col("document"), f"$.{key}", "array<variant>")
    return docs.select(*SNAPSHOT_KEY, F.posexplode(arr).alias("pos", "e"))


def snapshot_collections(docs: DataFrame) -> DataFrame:
    """Distinct non-null collection names per usable snapshot."""
    els = _elements(docs, "collections")
    return els.select(*SNAPSHOT_KEY, vget(F.col("e"), "$.collection", "string").alias("collection")).filter(
        F.col("collection").isNotNull()
    ).distinct()


def _first_per_field(els: DataFrame) -> DataFrame:
    """Keep the first element of each (snapshot, collection, field).

    Every window is partitioned by snapshot, so one shuffle serves both the
    dedupe and the ordinal; a snapshot's elements are bounded by its document.
    """
    els = els.filter(F.col("collection").isNotNull() & F.col("field").isNotNull()).repartition("snapshot_id")
    first = Window.partitionBy("snapshot_id", "collection", "field").orderBy("pos")
    return els.withColumn("_rank", F.row_number().over(first)).filter(F.col("_rank") == 1).drop("_rank")


def snapshot_fields(docs: DataFrame) -> DataFrame:
    """One row per declared column, with its type and constraints."""
    e = F.col("e")
    schema = vget(e, "$.schema")
    els = _elements(docs, "fields").select(
        *SNAPSHOT_KEY, "pos",
        vget(e, "$.collection", "string").alias("collection"),
        vget(e, "$.field", "string").alias("field"),
        vget(e, "$.type", "string").alias("type"),
        vget(schema, "$.data_type", "string").alias("data_type"),
        vget(schema, "$.is_nullable", "boolean").alias("nullable"),
        F.coalesce(vget(schema, "$.is_primary_key", "boolean"), F.lit(False)).alias("is_key"),
        json_text(vget(schema, "$.default_value")).alias("default_value"),
        vget(schema, "$.numeric_precision", "int").alias("numeric_precision"),
        vget(schema, "$.numeric_scale", "int").alias("numeric_scale"),
        vget(schema, "$.max_length", "int").alias("max_length"),
    )
    kept = _first_per_field(els)
    order = Window.partitionBy("snapshot_id", "collection").orderBy("pos")
    return kept.withColumn("ordinal", F.row_number().over(order).cast("int")).select(
        *SNAPSHOT_KEY, "collection", "field", "ordinal", *FIELD_ATTRS
    )


def snapshot_relations(docs: DataFrame) -> DataFrame:
    """One row per declared relation: which column points at which collection."""
    e = F.col("e")
    els = _elements(docs, "relations").select(
        *SNAPSHOT_KEY, "pos",
        vget(e, "$.collection", "string").alias("collection"),
        vget(e, "$.field", "string").alias("field"),
        vget(e, "$.related_collection", "string").alias("related_collection"),
        vget(e, "$.schema.foreign_key_column", "string").alias("related_field"),
    )
    return _first_per_field(els).select(*SNAPSHOT_KEY, "collection", "field", "related_collection", "related_field")


class SchemaFrames:
    """Collections, fields and relations of a set of snapshots, parsed once."""

    def __init__(self, snapshots: DataFrame, parsed: DataFrame | None = None):
        self.parsed = parsed_once(snapshots) if parsed is None else parsed
        docs = usable_documents(snapshots, self.parsed)
        self.collections, self.fields, self.relations = in_parallel([
            lambda: materialize(snapshot_collections(docs)),
            lambda: materialize(snapshot_fields(docs)),
            lambda: materialize(snapshot_relations(docs)),
        ])

    def latest(self) -> DataFrame:
        return latest_snapshot(None, self.parsed)

    def current(self, latest: DataFrame) -> "SchemaFrames":
        """Restrict the frames to the chosen snapshot of each environment."""
        chosen = latest.select("snapshot_id")
        out = object.__new__(SchemaFrames)
        out.parsed = self.parsed
        out.collections = self.collections.join(chosen, "snapshot_id", "left_semi")
        out.fields = self.fields.join(chosen, "snapshot_id", "left_semi")
        out.relations = self.relations.join(chosen, "snapshot_id", "left_semi")
        return out
