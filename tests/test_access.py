"""Waiting lists, care after a crisis and customer retention."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import access as a
from lakeshore.plans import access_sql as q

from compare import assert_same_rows, duck

CASES = [(a.appointment_backlog_query, q.APPOINTMENT_BACKLOG_SQL), (a.crisis_follow_up_query, q.CRISIS_FOLLOW_UP_SQL),
         (a.customer_retention_query, q.CUSTOMER_RETENTION_SQL)]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=["backlog", "crisis", "retention"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)


def test_next_care_is_later_than_the_contact(spark):
    def times(*rows):
        return spark.createDataFrame(rows, "patient_id string, hour int").select("patient_id", F.timestamp_seconds(F.col("hour") * 3600).alias("at"))

    found = a.next_care(times(("a", 1), ("a", 5), ("a", 5), ("a", 9), ("b", 1)), times(("a", 5), ("a", 5), ("a", 8), ("c", 2)))
    hours = found.select("patient_id", F.hour("at"), F.hour("care_at")).collect()
    assert sorted(map(tuple, hours), key=str) == [("a", 1, 5), ("a", 5, 8), ("a", 5, 8), ("a", 9, None), ("b", 1, None)]


def test_waiting_follows_from_bookings_and_ends(spark, odd):
    lines = {}
    for r in sorted(a.appointment_backlog_query(spark, odd).collect()):
        before = lines.get(r.service_line)
        assert r.waiting == (before.waiting if before else 0) + r.booked - r.ended and r.waiting >= 0
        assert before is None or r.day == before.day + dt.timedelta(days=1)
        lines[r.service_line] = r
    assert lines and all(r.day == dt.date(2024, 3, 31) for r in lines.values())
