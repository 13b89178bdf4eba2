"""Counting and top-k.

Rankings group by normalised keys and show the smallest raw spelling of each
key. Top-k of one ranking plans as a single ``TakeOrderedAndProject``; top-k
per group uses ``row_number`` with a filter, which Spark plans with a
partial group limit before the shuffle, so a large group never travels whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order``; ``position`` adds their 1-based place."""
    head = df.orderBy(*order).limit(k)
    if position is None:
        return head
    # At most k rows remain, so numbering them in one partition is cheap.
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    position: str = "_pos", keep_position: bool = False) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their 1-based place."""
    w = Window.partitionBy(*group).orderBy(*order)
    out = df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)
    return out if keep_position else out.drop(position)
