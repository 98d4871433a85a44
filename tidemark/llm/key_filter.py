"""A filter of fixed size that drops most rows without a wanted key before they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of the filter, and how many of them lie in one word.
BITS = 1 << 23
WORD = 64


def probably_in(rows: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose hashed long ``key`` is in ``keys``, with some others, and the rest.

    ``keys`` has one column. Its filter has at most 131,072 words however many
    keys there are, and Spark looks it up by itself, so that a task that hands
    texts to Python needs no second worker for it. With more keys more other
    rows pass, so a join has to follow. Null keys are in the rest.
    """
    wanted = keys.toDF("key").where("key is not null").select(F.pmod("key", F.lit(BITS)).alias("bit"))
    words = wanted.groupBy(F.floor(F.col("bit") / WORD).alias("filter word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % WORD).cast("int"))).alias("filter bits"))
    words = rows.sparkSession.createDataFrame(words.toArrow())
    bit = F.pmod(key, F.lit(BITS))
    looked_up = rows.join(F.broadcast(words), F.floor(bit / WORD) == F.col("filter word"), "left")
    found = F.coalesce(F.getbit("filter bits", (bit % WORD).cast("int")), F.lit(0)) == 1
    listed, others = (looked_up.where(part).drop("filter word", "filter bits") for part in (found, ~found))
    return listed, others
