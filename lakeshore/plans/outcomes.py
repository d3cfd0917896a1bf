"""How patients fare over time: spells of equal risk, symptoms after therapy began, and relapses after remission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.calendar import as_date, days_between, plus_days, utc_date
from lakeshore.plans import care as C
from lakeshore.plans.cohorts import risk_band
from lakeshore.workspace import read_source

MAX_PHQ9 = 27.0
BANDS = ("low", "medium", "high")
ILL_FROM, WELL_BELOW = 10, 5  # PHQ-9 scores
RECENT_THERAPY_DAYS = 90


def patient_risk_history(snapshot: DataFrame, end=C.SNAPSHOT_END) -> DataFrame:
    """One row per patient and unbroken run of days in the same risk band.

    ``snapshot`` holds every day from a patient's first score to ``end``, so
    that a run ends the day before the next begins.  A patient has no more rows
    than the snapshot has days, which bounds the windows.
    """
    by_day = Window.partitionBy("patient_id").orderBy("snapshot_date")
    by_run = Window.partitionBy("patient_id").orderBy("from_date")
    band = risk_band(F.col("phq9_score_latest") / MAX_PHQ9)
    starts = (snapshot.select("patient_id", F.col("snapshot_date").alias("from_date"), band.alias("risk_band"),
                              F.lag(band).over(by_day).alias("_before"))
              .where(~F.col("risk_band").eqNullSafe(F.col("_before"))))
    to_date = F.coalesce(F.date_sub(F.lead("from_date").over(by_run), 1), F.lit(as_date(end)))
    order = F.array(*map(F.lit, BANDS))
    return starts.select(
        "patient_id", F.row_number().over(by_run).alias("period_no"), "risk_band", "from_date", to_date.alias("to_date"),
        (F.datediff(to_date, "from_date") + 1).alias("days_held"),
        (F.array_position(order, F.col("risk_band")) > F.array_position(order, F.col("_before"))).alias("escalated"))


def therapy_outcomes(sessions: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Mean PHQ-9, and its mean change, in each week since the first session, by that session's modality.

    ``sessions`` are refined and ``snapshot`` holds a score for every day.
    Every patient is followed from the day of their first session; without a
    score on that day there is nothing to compare with, and they are left out.
    """
    first = (sessions.groupBy("patient_id").agg(F.min(F.struct("session_ts", "session_id", "modality")).alias("first"))
             .select("patient_id", utc_date(F.col("first.session_ts")).alias("start"), "first.modality"))
    day, score = F.datediff("snapshot_date", "start"), F.col("phq9_score_latest")
    followed = snapshot.join(first, "patient_id").where((day >= 0) & (day % 7 == 0))
    baseline = F.max(F.when(day == 0, score)).over(Window.partitionBy("patient_id"))
    return (followed.withColumn("_baseline", baseline).where(F.col("_baseline").isNotNull())
            .groupBy("modality", (day / 7).cast("int").alias("weeks_since_start"))
            .agg(F.count(F.lit(1)).alias("patients"), F.avg(score).alias("mean_phq9"), F.avg(score - F.col("_baseline")).alias("mean_change")))


def remissions(scores: DataFrame) -> DataFrame:
    """(patient_id, remitted, relapsed, last_seen) for every patient whose symptoms remitted after an illness.

    ``scores(patient_id, at, phq9_score)`` are valid, and ``at`` puts a
    patient's scores in order and begins with their time.  Each step is an
    aggregation that starts before rows are moved, so that a patient with very
    many scores needs no sorting.
    """
    ill, well = F.col("phq9_score") >= ILL_FROM, F.col("phq9_score") < WELL_BELOW
    fell_ill = scores.where(ill).groupBy("patient_id").agg(F.min("at").alias("ill_at"))
    remitted = (scores.where(well).join(fell_ill, "patient_id").where(F.col("at") > F.col("ill_at"))
                .groupBy("patient_id").agg(F.min("at").alias("well_at")))
    return (scores.join(remitted, "patient_id").where(F.col("at") >= F.col("well_at")).groupBy("patient_id").agg(
        F.min("at.event_ts").alias("remitted"), F.min(F.when(ill, F.col("at.event_ts"))).alias("relapsed"),
        F.max("at.event_ts").alias("last_seen")))


def relapse_after_remission(screenings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per week since remission, the share of patients still free of relapse, with and without recent therapy.

    ``screenings`` are clean and ``sessions`` refined.  Patients are followed
    to their relapse or their last score, and those seen for fewer weeks no
    longer count among the ones at risk (a Kaplan-Meier estimate).
    """
    scores = screenings.where(C.valid_phq9(F.col("phq9_score"))).select(
        "patient_id", F.struct("event_ts", "event_id").alias("at"), "phq9_score")
    found = remissions(scores)
    recent = (sessions.join(found, "patient_id")
              .where((F.col("session_ts") >= plus_days(F.col("remitted"), -RECENT_THERAPY_DAYS)) & (F.col("session_ts") < F.col("remitted")))
              .select("patient_id", F.lit(True).alias("had_therapy")).distinct())
    weeks = F.floor(days_between(F.coalesce("relapsed", "last_seen"), F.col("remitted")) / 7).cast("int")
    left = (found.join(recent, "patient_id", "left")
            .groupBy(F.coalesce("had_therapy", F.lit(False)).alias("had_therapy"), weeks.alias("weeks_since_remission"))
            .agg(F.count(F.lit(1)).alias("left"), F.count("relapsed").alias("relapses")))
    every = left.groupBy("had_therapy").agg(F.max("weeks_since_remission").alias("last")).select(
        "had_therapy", F.explode(F.sequence(F.lit(0), "last")).alias("weeks_since_remission"))
    # a group has one row per week
    by_week = Window.partitionBy("had_therapy").orderBy("weeks_since_remission")
    at_risk = F.sum("left").over(by_week.rowsBetween(0, Window.unboundedFollowing))
    return (every.join(left, ["had_therapy", "weeks_since_remission"], "left").fillna(0, ["left", "relapses"])
            .withColumn("at_risk", at_risk)
            .select("had_therapy", "weeks_since_remission", "at_risk", "relapses",
                    F.product(1 - F.col("relapses") / F.col("at_risk")).over(by_week).alias("relapse_free")))


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.daily_snapshot(C.clean_screenings(read_source(spark, data_dir, "screening_events")))


def patient_risk_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient's risk bands since their first screening."""
    return patient_risk_history(_snapshot(spark, data_dir))


def therapy_outcomes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symptoms by week of therapy and modality."""
    return therapy_outcomes(C.refine_sessions(read_source(spark, data_dir, "therapy_sessions")), _snapshot(spark, data_dir))


def relapse_after_remission_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long patients stay well, by whether they had therapy before."""
    return relapse_after_remission(C.clean_screenings(read_source(spark, data_dir, "screening_events")),
                                   C.refine_sessions(read_source(spark, data_dir, "therapy_sessions")))
