"""Connected components of links between rows, by repeated contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize


def merge_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Update ``labels`` (node, component) by ``links`` (a, b) between components.

    In each round every component joins its smallest neighbour if that is
    smaller than itself, and links are renamed to the new components, until no
    link between two components is left. Ids are hashes, so a constant part of
    the components vanishes per round. Each round is written to the shared
    folder, which cuts the lineage.
    """
    links = materialize(links.where("a <> b").distinct())
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joins = materialize(both.groupBy("a").agg(F.min("b").alias("into")).where("into < a"))
        labels = materialize(
            labels.join(joins, labels["component"] == joins["a"], "left")
            .select("node", F.coalesce("into", "component").alias("component"))
        )
        for end in ("a", "b"):
            renamed = joins.select(F.col("a").alias("old"), "into")
            links = links.join(renamed, links[end] == renamed["old"], "left").withColumn(end, F.coalesce("into", end)).drop("old", "into")
        links = materialize(links.where("a <> b").distinct())
    return labels
