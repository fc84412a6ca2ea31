"""Top-k, globally and per group.

A global top-k plans as ``TakeOrderedAndProject``: every task keeps its own k
best rows and only those reach the final merge. A per-group top-k filters a
``row_number`` window, which Spark plans with a partial group limit before
the shuffle, so a group of any size sends at most k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in ``order`` (ties must be broken inside ``order``)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group, with the rank as a bigint column."""
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(window))
            .where(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("bigint")))
