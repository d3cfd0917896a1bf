"""Keep one row per key.

``latest_per_key`` is ``row_number() == 1`` over a window on the key.  Spark
plans it with a partial ``WindowGroupLimit`` before the shuffle, so a key with
many copies (even a third of the table) sends at most one row per map
partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first(columns: Sequence[str]) -> list[Column]:
    """Descending sort keys with NULL lowest (NULLs sort after values)."""
    return [F.col(c).desc_nulls_last() for c in columns]


def oldest_first(columns: Sequence[str]) -> list[Column]:
    """Ascending sort keys with NULL last."""
    return [F.col(c).asc_nulls_last() for c in columns]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group in ``order``; ``order`` should be total."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_columns: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order_columns`` (left to right, NULL lowest) per key."""
    return first_per_key(df, keys, newest_first(order_columns))
