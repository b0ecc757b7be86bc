"""Keeping one row per key: exact copies and re-delivered versions.

The rows are shuffled once, by their key, and the plan is the same whatever
the size of the input or the number of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _keep_latest(df: DataFrame, keys: list[str], order_col: str | None) -> DataFrame:
    # a window sorts and can spill; an aggregate would copy each wide row into its buffer
    order = F.lit(1) if order_col is None else F.col(order_col).desc()
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("_rk", F.row_number().over(w)).where("_rk = 1").drop("_rk")


def keep_one_per_key(df: DataFrame, keys: list[str], order_col: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``, or any row.

    Rows that tie on the key (and on ``order_col``) must be identical copies,
    so which one survives does not matter.
    """
    return _keep_latest(df, keys, order_col).select(*df.columns)


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """The latest row of each key by ``order_col`` with one shuffle on the key.

    Used for narrow tables (exported planes) where every key may repeat and a
    direct window is the cheapest plan: the key spreads a hot site's rows over
    many partitions.
    """
    return _keep_latest(df, keys, order_col)
