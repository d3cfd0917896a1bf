"""Data-quality checks and expectations as DataFrames.

* ``metric_checks``: several checks over one table in one aggregate; each
  becomes a row ``(check_name, metric, threshold, passed)``.
* ``report``: the union of check rows plus an ``overall`` row whose metric
  is the number of failed checks.  Nothing raises; ``require_passed`` is the
  strict variant.
* ``expect_or_drop`` / ``expect``: keep the rows that satisfy a named rule
  (or all rows) and count the failures during the same pass (``observe``).
* ``rule_counts``: pass and fail counts per named rule, one aggregate, then
  unpivoted to one row per rule.
* ``freshness``: age of the newest row per source against a limit.

A rule whose predicate is NULL counts as failed.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lakeshore.functions.calendar import hours_between
from lakeshore.workspace import cut_lineage

REPORT_SCHEMA = "check_name string, metric double, threshold double, passed boolean"


@dataclass(frozen=True)
class Check:
    """A named metric compared with a threshold (``at_least`` or ``at_most``)."""

    name: str
    metric: Column
    threshold: float
    at_least: bool = True


def at_least(name: str, metric: Column, threshold: float) -> Check:
    return Check(name, metric, threshold, True)


def at_most(name: str, metric: Column, threshold: float) -> Check:
    return Check(name, metric, threshold, False)


def metric_checks(df: DataFrame, checks: Sequence[Check], groups: DataFrame | None = None) -> DataFrame:
    """Evaluate every check's metric in one aggregate over ``df``; one row per check.

    With ``groups``, whose columns ``df`` has too, one row per group and check;
    the metrics of a group without rows are 0.
    """
    by = groups.columns if groups else []
    metrics = df.groupBy(*by).agg(*[c.metric.cast("double").alias(f"m{i}") for i, c in enumerate(checks)])
    if groups:
        found = metrics.withColumn("_found", F.lit(True))
        metrics = groups.join(found, by, "left").select(
            *by, *[F.when(F.col("_found"), F.col(f"m{i}")).otherwise(0.0).alias(f"m{i}") for i in range(len(checks))])
    rows = []
    for i, c in enumerate(checks):
        m = F.col(f"m{i}")
        passed = (m >= F.lit(c.threshold)) if c.at_least else (m <= F.lit(c.threshold))
        rows.append(F.struct(F.lit(c.name).alias("check_name"), m.alias("metric"),
                             F.lit(float(c.threshold)).alias("threshold"),
                             F.coalesce(passed, F.lit(False)).alias("passed")))
    return metrics.select(*by, F.inline(F.array(*rows)))


def report(parts: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """All check rows, then ``overall``, for each value of ``by``: metric = failed checks, passed when none failed."""
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = cut_lineage(rows)  # a row per check, so that none is evaluated twice
    overall = rows.groupBy(*by).agg(
        F.lit("overall").alias("check_name"),
        F.count_if(~F.col("passed")).cast("double").alias("metric"),
        F.lit(0.0).alias("threshold"),
        F.coalesce(F.bool_and("passed"), F.lit(True)).alias("passed"),
    )
    return rows.unionByName(overall)


class ValidationFailed(RuntimeError):
    """Raised by ``require_passed`` when a report's overall check failed."""


def require_passed(report_df: DataFrame) -> DataFrame:
    """Return the report, or raise ``ValidationFailed`` listing the failed checks."""
    rows = report_df.collect()
    failed = [r["check_name"] for r in rows if not r["passed"] and r["check_name"] != "overall"]
    if failed:
        raise ValidationFailed("failed checks: " + ", ".join(failed))
    return report_df


def _holds(rule: Column) -> Column:
    return F.coalesce(rule, F.lit(False))


def expect_or_drop(df: DataFrame, name: str, rule: Column) -> tuple[DataFrame, Observation]:
    """Rows satisfying ``rule``; the observation counts the dropped rows as ``name``."""
    obs = Observation(f"expect_{uuid.uuid4().hex}")
    counted = df.observe(obs, F.count_if(~_holds(rule)).alias(name))
    return counted.where(_holds(rule)), obs


def expect(df: DataFrame, name: str, rule: Column) -> tuple[DataFrame, Observation]:
    """All rows; the observation counts the rows failing ``rule`` as ``name``."""
    obs = Observation(f"expect_{uuid.uuid4().hex}")
    return df.observe(obs, F.count_if(~_holds(rule)).alias(name)), obs


def rule_counts(df: DataFrame, table_name: str, rules: Mapping[str, Column],
                failed_counts: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per rule: ``(rule_name, table_name, passed, failed, fail_rate)``.

    ``failed_counts`` gives rules counted by an aggregate instead of a row
    predicate (for example rows minus distinct keys).
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    names = []
    for i, (name, rule) in enumerate(rules.items()):
        aggs.append(F.count_if(~_holds(rule)).alias(f"f{i}"))
        names.append(name)
    for j, (name, expr) in enumerate((failed_counts or {}).items()):
        aggs.append(expr.alias(f"f{len(names)}"))
        names.append(name)
    counts = df.agg(*aggs)
    rows = [F.struct(F.lit(n).alias("rule_name"), F.col(f"f{i}").cast("bigint").alias("failed"))
            for i, n in enumerate(names)]
    return counts.select("_rows", F.inline(F.array(*rows))).select(
        "rule_name", F.lit(table_name).alias("table_name"),
        (F.col("_rows") - F.col("failed")).cast("bigint").alias("passed"),
        F.col("failed"),
        F.when(F.col("_rows") > 0, F.col("failed") / F.col("_rows")).otherwise(F.lit(0.0)).alias("fail_rate"),
    )


def freshness(sources: Sequence[tuple[str, DataFrame, str]], now: Column, max_lag_hours: float) -> DataFrame:
    """One row per source: newest timestamp, lag in hours from ``now``, within the limit."""
    parts = []
    for name, df, ts_col in sources:
        newest = df.agg(F.max(ts_col).alias("newest_ts"))
        lag = hours_between(now, F.col("newest_ts"))
        parts.append(newest.select(
            F.lit(name).alias("source"), "newest_ts", lag.alias("lag_hours"),
            F.coalesce(lag <= F.lit(max_lag_hours), F.lit(False)).alias("passed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
