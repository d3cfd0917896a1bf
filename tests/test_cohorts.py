"""Snapshots and weekly trends: few rows shuffled, and patients counted once."""

from __future__ import annotations

import datetime as dt

from lakeshore.plans.care import clean_screenings_query, daily_snapshot


def test_days_are_added_after_the_last_shuffle(spark, tiny):
    plan = daily_snapshot(clean_screenings_query(spark, tiny))._jdf.queryExecution().executedPlan().toString()
    # a plan names what runs last first
    assert plan.index("Generate explode") < plan.index("Exchange")
