"""Versioned history of keyed records, without a table format.

A history is an append-only set of records, each stamped with the load that
wrote it (``_version``, increasing with load time) and its sequence columns.
The state at a version or a time is the latest record per key among the
records loaded by then; retention drops records that were superseded before a
cutoff, after which reads of earlier states must fail instead of returning a
partial picture.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.operators.dedup import latest_per_key


class HistoryExpired(RuntimeError):
    """An as-of read asked for a state older than the retained history."""


def version_map(days: Sequence[dt.date]) -> dict:
    """Load days in ascending order numbered 1, 2, ..."""
    return {d: i + 1 for i, d in enumerate(sorted(days))}


def version_of(day: Column, versions: dict) -> Column:
    """A literal lookup of a load day's version number (NULL if unknown)."""
    if not versions:
        return F.lit(None).cast("int")
    pairs = []
    for d, v in versions.items():
        pairs += [F.lit(d), F.lit(v)]
    return F.element_at(F.create_map(*pairs), day).cast("int")


def state_at_version(history: DataFrame, keys: Sequence[str], version: int,
                     order_columns: Sequence[str], version_col: str = "_version") -> DataFrame:
    """Latest record per key among records of versions up to ``version``."""
    return latest_per_key(history.where(F.col(version_col) <= version), keys, order_columns)


def state_at_time(history: DataFrame, keys: Sequence[str], at: Column, order_columns: Sequence[str],
                  time_col: str, retained_from: dt.datetime | None = None,
                  at_value: dt.datetime | None = None) -> DataFrame:
    """Latest record per key among records with ``time_col`` <= ``at``.

    Raises ``HistoryExpired`` when ``at_value`` is before ``retained_from``.
    """
    if retained_from is not None and at_value is not None and at_value < retained_from:
        raise HistoryExpired(f"history before {retained_from.isoformat()} has been expired")
    return latest_per_key(history.where(F.col(time_col) <= at), keys, order_columns)


def with_superseded_at(history: DataFrame, keys: Sequence[str], load_col: str, time_col: str) -> DataFrame:
    """Adds ``superseded_at``: the time of the key's next load, NULL for the current record.

    The window runs per key over that key's load records, which stay few.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(load_col).asc(), F.col(time_col).asc())
    return history.withColumn("superseded_at", F.lead(time_col).over(w))
