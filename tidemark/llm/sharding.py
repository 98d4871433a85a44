"""Sharding by a weighted hash tree of regions, racks and shards."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHARDS = 40
REGIONS = 4
RACKS = 2
# Rows that share a numbering group, on average; groups are numbered in parallel.
GROUP_ROWS = 50_000


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree with its weight."""

    region: int
    rack: int
    number: int
    weight: float = 1.0


def even_tree(shards: int, regions: int = REGIONS, racks: int = RACKS) -> list[Shard]:
    """Shards of equal weight, dealt in turn to regions and to the racks of each region.

    A shard keeps its place when more are added.
    """
    return [Shard(i % regions, i // regions % racks, i) for i in range(shards)]


def place(key: Column, tree: list[Shard]) -> Column:
    """The shard of a key: descend from region to rack to shard, at each level to the node with the least draw.

    A shard draws -ln(u) / weight, with u hashed from the key and the shard. A
    rack's draw is the least of its shards' draws, and a region's the least of
    its racks' draws. The least of such draws is distributed as one draw of
    the summed weight, so every node gets rows in proportion to its weight. A
    changed weight changes draws only on the path above it: rows move only into
    a subtree that grew, and in it only to the shard that grew.
    """

    def draw(shard: Shard) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard.number)), 11) + F.lit(0.5)) * F.lit(2.0**-53)
        return F.struct((-F.log(unit) / shard.weight).alias("draw"), F.lit(shard.number).alias("shard"))

    def least(nodes: list[Column]) -> Column:
        return F.least(*nodes) if len(nodes) > 1 else nodes[0]

    regions = []
    for region in sorted({s.region for s in tree}):
        inside = [s for s in tree if s.region == region]
        racks = [least([draw(s) for s in inside if s.rack == rack]) for rack in sorted({s.rack for s in inside})]
        regions.append(least(racks))
    return least(regions)["shard"]


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into one of ``shards`` shards by its id, and number it there.

    ``grown_shard`` is its shard once there is one more. ``slot`` counts from 0
    without gaps in each shard. Rows are numbered in groups, hashed from the id,
    whose first slots come from counts, so that a large shard is no single
    task's work.

    ``size`` is the text's UTF-8 bytes plus 16; a null text has none and the
    checksum of an empty one. Null ids share a shard and rows with equal ids
    stay together, each with a slot of its own. An empty table gives an empty
    result, and further columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    groups = max(16, -(-rows.count() // (shards * GROUP_ROWS)))
    text = F.coalesce(F.col("text"), F.lit(""))
    group = F.pmod(F.xxhash64("doc_id", F.lit("group")), F.lit(groups)).cast("int")
    placed = place(F.col("doc_id"), even_tree(shards)).cast("int")
    sized = rows.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        placed.alias("shard"),
        place(F.col("doc_id"), even_tree(shards + 1)).cast("int").alias("grown_shard"),
        group.alias("numbered_with"),
    )
    counts = rows.select(placed.alias("shard"), group.alias("numbered_with")).groupBy("shard", "numbered_with").count()
    earlier = Window.partitionBy("shard").orderBy("numbered_with").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select(
        "shard",
        "numbered_with",
        F.sum("count").over(earlier).alias("before"),
    )
    inside = Window.partitionBy("shard", "numbered_with").orderBy("doc_id", "text_crc32")
    return (
        sized.withColumn("inside", F.row_number().over(inside))
        .join(first, ["shard", "numbered_with"])
        .select(
            "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
            (F.col("inside") - 1 + F.coalesce("before", F.lit(0))).cast("long").alias("slot"), "grown_shard",
        )
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document among 40, and its shard among 41."""
    return shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
