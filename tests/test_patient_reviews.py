"""Risk histories, therapy outcomes, worklist, retraining and live indicators."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from lakeshore.plans import deidentified, indicators, outcomes
from lakeshore.plans.indicators_sql import RISK_INDICATORS_SQL
from lakeshore.plans.outcomes_sql import PATIENT_RISK_HISTORY_SQL, RELAPSE_AFTER_REMISSION_SQL, THERAPY_OUTCOMES_SQL
from lakeshore.plans.patients_sql import deidentified_timeline_sql


def test_risk_history_of_one_patient(spark):
    scores = [3, 3, 12, 12, 25, 12, 3]
    days = [("a", dt.date(2024, 3, 25) + dt.timedelta(days=i), s) for i, s in enumerate(scores)] + [("b", dt.date(2024, 3, 31), 0)]
    found = outcomes.patient_risk_history(spark.createDataFrame(days, "patient_id string, snapshot_date date, phq9_score_latest int")).collect()
    assert sorted((r.patient_id, r.period_no, r.risk_band, r.from_date.day, r.to_date.day, r.days_held, r.escalated) for r in found) == [
        ("a", 1, "low", 25, 26, 2, None), ("a", 2, "medium", 27, 28, 2, True), ("a", 3, "high", 29, 29, 1, True),
        ("a", 4, "medium", 30, 30, 1, False), ("a", 5, "low", 31, 31, 1, False), ("b", 1, "low", 31, 31, 1, None)]


def test_relapses_are_counted_among_those_still_followed(spark):
    day, at = dt.timedelta(days=1), dt.datetime(2024, 1, 1)
    seen = {"back": [(0, 12), (1, 4), (15, 10), (90, 3)], "well": [(0, 10), (1, 0), (8, 9)], "never_ill": [(0, 3), (5, 4)],
            "still_ill": [(0, 20), (9, 5)], "ends_at_once": [(0, 11), (2, 1)]}
    rows = [(p, at + d * day, i, s) for p, scores in seen.items() for i, (d, s) in enumerate(scores)]
    screenings = spark.createDataFrame(rows, "patient_id string, event_ts timestamp, event_id long, phq9_score int")
    # a session at the very time of the remission came too late to count
    sessions = spark.createDataFrame([("back", at), ("back", at), ("well", at + day), ("ends_at_once", at - 88 * day)], "patient_id string, session_ts timestamp")
    found = outcomes.relapse_after_remission(screenings, sessions).collect()
    assert sorted(map(tuple, found)) == [(False, 0, 1, 0, 1.0), (False, 1, 1, 0, 1.0), (True, 0, 2, 0, 1.0), (True, 1, 1, 0, 1.0), (True, 2, 1, 1, 0.0)]


def test_published_tables_hold_no_patient_ids(spark, tmp_path):
    events = spark.createDataFrame([("made-up-1", dt.datetime(2024, 1, d), kind, d, "x") for d, kind in ((1, "fill"), (2, "contact"), (3, "session"))],
                                   "patient_id string, event_ts timestamp, kind string, source_id long, detail string")
    snapshot = spark.createDataFrame([("made-up-1", 3), ("made-up-2", 4)], "patient_id string, phq9_score_latest int")
    about = spark.createDataFrame([("made-up-2", 1990, "F", "North")], "patient_id string, birth_year int, gender string, region string")

    def publish(secret, rows=events):
        return deidentified.publish_deidentified(spark, str(tmp_path / f"{secret}-{rows is events}"), rows, snapshot, about, secret)

    one, other = publish("made-up-secret"), publish("another")
    timeline = sorted(one["timeline"].select("seq", "kind").collect())
    assert timeline == [(1, "fill"), (2, "session")]
    tokens = [{r.patient_token for r in tables[name].collect()} for tables in (one, other) for name in ("timeline", "daily_snapshot")]
    assert tokens[0] < tokens[1] and tokens[2] < tokens[3] and not tokens[1] & tokens[3]
    with pytest.raises(ValueError, match="patient ids"):
        publish("another", events.withColumn("detail", F.lit("made-up-2")))


def test_indicators_follow_late_and_repeated_batches(spark, odd, tmp_path):
    screenings, contacts = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("screening_events", "helpline_contacts"))
    path, points = str(tmp_path / "indicators"), str(tmp_path / "points")

    def run():
        indicators.follow_risk(spark, str(tmp_path / "screenings"), str(tmp_path / "contacts"), path, points)

    for part in (2, 0, 1):  # any order of arrival
        for df, key, folder in ((screenings, "event_id", "screenings"), (contacts, "contact_id", "contacts")):
            df.where(F.pmod(F.xxhash64(key), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(str(tmp_path / folder))
        run()
    found = indicators.current_indicators(spark, path)
    assert_same_rows(found, duck(odd), RISK_INDICATORS_SQL)
    last = max(int(name) for name in os.listdir(f"{points}/commits") if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{points}/commits/{name}")
    run()
    assert_same_rows(indicators.current_indicators(spark, path), duck(odd), RISK_INDICATORS_SQL)
