"""Join helpers that keep skewed keys and small sides safe at scale."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is ever shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000

_SIZES: "weakref.WeakKeyDictionary[DataFrame, int]" = weakref.WeakKeyDictionary()


def small_size(df: DataFrame) -> int:
    """Row count of a frame expected to be small, counted once per frame object."""
    if df not in _SIZES:
        _SIZES[df] = df.count()
    return _SIZES[df]


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", limit: int = BROADCAST_ROW_LIMIT,
               size: int | None = None) -> DataFrame:
    """Join ``big`` with a side expected to be small.

    The small side's size is checked first (``size`` when the caller knows
    it). Under ``limit`` rows it is broadcast, so the big side is never
    shuffled on a coarse key such as an environment, where one hot project
    would land in one task. Above the limit the plain join runs and adaptive
    execution splits skewed partitions.
    """
    rows = small_size(small) if size is None else size
    side = F.broadcast(small) if rows <= limit else small
    joined = big.join(side, on, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        # Semi and anti joins keep only the big side; keep its column order too.
        return joined.select(*big.columns)
    return joined
