"""Clinical sources: cleaning and per-patient longitudinal measures.

Cleaning (one pass each, no row dropped for quality except a missing patient):

* ``clean_screenings``: one row per re-sent questionnaire (the first event id).
* ``refine_appointments``: the current row of each booking, status normalized,
  waiting time and a schedule validity flag.
* ``refine_sessions``, ``refine_medication``, ``refine_helpline``.

Measures build on the cleaned tables: daily symptom snapshots and their
deltas, no-show ratios and hotspots, visit regularity, refill gaps, helpline
spikes, provider utilisation, waiting-time percentiles, program lift and one
ordered journey per patient.

Scale notes
-----------
* Per-patient windows (snapshots, gaps, journeys) are bounded by one person's
  history, not by the data volume: a patient has at most a few events a day.
* The daily snapshot first collapses screenings to one row per patient and
  day (a partial aggregate), then repeats each until the patient's next one.
* Ranks and percentiles over whole tables use the range-split operators of
  ``lakeshore.operators.ordered`` rather than a one-task window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.calendar import as_date, as_utc_datetime, days_between, plus_days, utc_date, utc_ts, week_start
from lakeshore.operators import checks as K
from lakeshore.operators import ordered as OR
from lakeshore.operators.dedup import first_per_key
from lakeshore.workspace import read_source

SNAPSHOT_START = dt.date(2023, 7, 1)
SNAPSHOT_END = dt.date(2024, 3, 31)
SPIKE_AT = dt.datetime(2024, 4, 1)
RULES_NOW = dt.datetime(2024, 4, 1)
MIN_PROVIDER_APPOINTMENTS = 5
MAX_SCHEDULE_DAYS = 365

SCREENING_KEY = ("patient_id", "event_ts", "source_system")
SCREENING_COLUMNS = ("event_id", "patient_id", "event_ts", "source_system", "phq9_score", "gad7_score",
                     "audit_score", "event_date")
HELD_OR_MISSED = ("attended", "no_show")


def valid_phq9(c: Column) -> Column:
    """PHQ-9 within its 0–27 range (NULL when the score is NULL)."""
    return c.between(0, 27)


def valid_gad7(c: Column) -> Column:
    """GAD-7 within its 0–21 range."""
    return c.between(0, 21)


def normalized_status(c: Column) -> Column:
    """Trimmed, lower-cased status with '-' as '_' (No-Show → no_show)."""
    return F.regexp_replace(F.lower(F.trim(c)), "-", "_")


# ---------------------------------------------------------------- cleaning


def clean_screenings(events: DataFrame) -> DataFrame:
    """One row per (patient, event time, source): the smallest event id; scores as landed."""
    kept = first_per_key(events.where(F.col("patient_id").isNotNull()), SCREENING_KEY, [F.col("event_id").asc()])
    return kept.select(*SCREENING_COLUMNS[:-1], utc_date(F.col("event_ts")).alias("event_date"))


def latest_appointment_rows(appointments: DataFrame) -> DataFrame:
    """The row with the greatest ``updated_ts`` per appointment (copies are identical)."""
    return first_per_key(appointments, ["appointment_id"], [F.col("updated_ts").desc()])


def with_schedule(df: DataFrame) -> DataFrame:
    """Adds ``wait_days`` and ``valid_schedule`` and normalizes ``status``."""
    valid = (F.col("scheduled_ts").isNotNull() & (F.col("scheduled_ts") >= F.col("booked_ts"))
             & (days_between(F.col("scheduled_ts"), F.col("booked_ts")) <= MAX_SCHEDULE_DAYS))
    valid = F.coalesce(valid, F.lit(False))
    return df.withColumns({
        "status": normalized_status(F.col("status")),
        "valid_schedule": valid,
        "wait_days": F.when(valid, days_between(F.col("scheduled_ts"), F.col("booked_ts"))),
    })


def refine_appointments(appointments: DataFrame) -> DataFrame:
    """Current state of each appointment that names a patient."""
    current = latest_appointment_rows(appointments).where(F.col("patient_id").isNotNull())
    return with_schedule(current).select(
        "appointment_id", "patient_id", "provider_id", "service_line", "booked_ts", "scheduled_ts", "status",
        "slot_minutes", "updated_ts", "wait_days", "valid_schedule")


def refine_sessions(sessions: DataFrame) -> DataFrame:
    """One row per session with a patient; modality normalized, impossible durations NULL."""
    return (sessions.where(F.col("patient_id").isNotNull()).dropDuplicates(["session_id"])
            .select("session_id", "patient_id", "clinician_id", "session_ts",
                    F.when(F.col("duration_min") > 0, F.col("duration_min")).alias("duration_min"),
                    F.lower(F.trim(F.col("modality"))).alias("modality"), "note_chars"))


FILL_IDENTITY = ("patient_id", "drug_class", "fill_date", "days_supply", "quantity", "pharmacy_id")


def refine_medication(fills: DataFrame) -> DataFrame:
    """Fills with a patient; a resubmitted fill (same content, NULL equal to NULL) keeps its smallest id."""
    kept = first_per_key(fills.where(F.col("patient_id").isNotNull()), FILL_IDENTITY, [F.col("fill_id").asc()])
    return kept.select("fill_id", "patient_id", "drug_class", "fill_date",
                       F.when(F.col("days_supply") != 0, F.col("days_supply")).alias("days_supply"),
                       "quantity", "pharmacy_id")


def refine_helpline(contacts: DataFrame) -> DataFrame:
    """Every contact; channel normalized, topics as a sorted set with its size."""
    topics = F.array_sort(F.array_distinct(F.col("topics")))
    return contacts.select(
        "contact_id", "patient_id", "contact_ts", F.lower(F.trim(F.col("channel"))).alias("channel"),
        topics.alias("topics"),
        F.when(F.col("topics").isNull(), F.lit(0)).otherwise(F.size(topics)).cast("int").alias("topic_count"),
        "duration_sec", "escalated", F.col("patient_id").isNull().alias("anonymous"))


def screening_expectations(events: DataFrame, appointments: DataFrame, now=RULES_NOW) -> DataFrame:
    """Pass and fail counts per named rule over all rows of its table."""
    now_ts = utc_ts(as_utc_datetime(now))
    distinct_keys = F.count_distinct(F.struct(*SCREENING_KEY))
    screening = K.rule_counts(events, "screening_events", {
        "valid_patient": F.col("patient_id").isNotNull(),
        "valid_event_ts": F.col("event_ts") <= now_ts,
        "valid_phq9": valid_phq9(F.col("phq9_score")),
        "valid_gad7": valid_gad7(F.col("gad7_score")),
        "valid_audit": F.col("audit_score").isNull() | F.col("audit_score").between(0, 40),
    }, {"unique_event": F.count(F.lit(1)) - distinct_keys})
    booking = K.rule_counts(appointments, "appointments", {
        "mandatory_keys": F.col("patient_id").isNotNull() & F.col("scheduled_ts").isNotNull(),
        "not_far_future": days_between(F.col("scheduled_ts"), F.col("booked_ts")) <= MAX_SCHEDULE_DAYS,
    })
    return screening.unionByName(booking)


# ---------------------------------------------------------------- symptom snapshots


def daily_snapshot(screenings: DataFrame, start=SNAPSHOT_START, end=SNAPSHOT_END) -> DataFrame:
    """Latest valid PHQ-9 and GAD-7 per patient and day, from the first valid PHQ-9 to ``end``.

    Scores from before ``start`` count from that day on.
    """
    start, end = as_date(start), as_date(end)
    order = F.struct("event_ts", "event_id")
    valid = {"phq9_score": valid_phq9(F.col("phq9_score")), "gad7_score": valid_gad7(F.col("gad7_score"))}
    scored = (screenings.where(F.col("event_date") <= F.lit(end))
              .groupBy("patient_id", F.greatest(F.col("event_date"), F.lit(start)).alias("_from"))
              .agg(*[F.max_by(score, F.when(ok, order)).alias(score) for score, ok in valid.items()]))
    w = Window.partitionBy("patient_id").orderBy("_from")
    held = scored.select("patient_id", "_from", F.date_sub(F.lead("_from").over(w), 1).alias("_to"),
                         *[F.last(score, ignorenulls=True).over(w).alias(f"{score}_latest") for score in valid])
    # days are added last, so that only days with a screening are shuffled and sorted
    days = F.explode(F.sequence("_from", F.coalesce("_to", F.lit(end))))
    return (held.where(F.col("phq9_score_latest").isNotNull())
            .select("patient_id", days.alias("snapshot_date"), "phq9_score_latest", "gad7_score_latest"))


def score_deltas(snapshot: DataFrame) -> DataFrame:
    """PHQ-9 change against 7 and 30 days earlier (NULL without a snapshot that day)."""
    w = Window.partitionBy("patient_id").orderBy("snapshot_date")

    def delta(days: int) -> Column:
        earlier_day = F.lag("snapshot_date", days).over(w)
        earlier = F.lag("phq9_score_latest", days).over(w)
        return F.when(F.date_diff(F.col("snapshot_date"), earlier_day) == days,
                      F.col("phq9_score_latest") - earlier).cast("int")

    return snapshot.select("patient_id", "snapshot_date", "phq9_score_latest",
                           delta(7).alias("phq9_delta_7d"), delta(30).alias("phq9_delta_30d"))


# ---------------------------------------------------------------- appointments


def no_show_ratio(refined: DataFrame) -> DataFrame:
    """Per patient: attended, no-shows and the share missed."""
    held = refined.where(F.col("status").isin(*HELD_OR_MISSED))
    out = held.groupBy("patient_id").agg(F.count_if(F.col("status") == "attended").alias("attended"),
                                         F.count_if(F.col("status") == "no_show").alias("no_shows"))
    return out.withColumn("no_show_ratio", F.col("no_shows") / (F.col("attended") + F.col("no_shows")))


def no_show_hotspots(refined: DataFrame, min_appointments: int = MIN_PROVIDER_APPOINTMENTS) -> DataFrame:
    """Providers with enough held or missed appointments, ranked by no-show rate (ties share a rank)."""
    held = refined.where(F.col("status").isin(*HELD_OR_MISSED) & F.col("provider_id").isNotNull())
    per = (held.groupBy("provider_id")
           .agg(F.count(F.lit(1)).alias("appointments"), F.count_if(F.col("status") == "no_show").alias("no_shows"))
           .where(F.col("appointments") >= min_appointments)
           .withColumn("no_show_ratio", F.col("no_shows") / F.col("appointments")))
    return OR.rank_descending(per, "no_show_ratio", "hotspot_rank").select(
        "provider_id", "appointments", "no_shows", "no_show_ratio", "hotspot_rank")


def access_kpis(refined: DataFrame) -> DataFrame:
    """Weekly attended against booked minutes per provider."""
    rows = refined.where(F.col("valid_schedule") & F.col("provider_id").isNotNull()
                         & F.col("status").isin("attended", "no_show", "cancelled"))
    held = F.col("status").isin(*HELD_OR_MISSED)
    out = (rows.groupBy("provider_id", week_start(utc_date(F.col("scheduled_ts"))).alias("week_start"))
           .agg(F.count(F.lit(1)).alias("appointments"),
                F.coalesce(F.sum(F.when(held, F.col("slot_minutes"))), F.lit(0)).cast("bigint").alias("booked_minutes"),
                F.coalesce(F.sum(F.when(F.col("status") == "attended", F.col("slot_minutes"))), F.lit(0))
                .cast("bigint").alias("attended_minutes")))
    return out.withColumn("utilisation", F.when(F.col("booked_minutes") != 0,
                                                F.col("attended_minutes") / F.col("booked_minutes")))


def wait_time_percentiles(refined: DataFrame) -> DataFrame:
    """Per service line: count, mean, median and 90th percentile of waiting days."""
    rows = refined.where(F.col("valid_schedule"))
    stats = rows.groupBy("service_line").agg(F.count(F.lit(1)).alias("appointments"),
                                             F.avg("wait_days").alias("mean_wait_days"))
    pct = OR.exact_percentiles(rows, ["service_line"], "wait_days", {"p50_wait_days": 0.5, "p90_wait_days": 0.9})
    s, p = stats.alias("s"), pct.alias("p")
    return s.join(p, F.col("s.service_line").eqNullSafe(F.col("p.service_line")), "left").select(
        "s.service_line", "s.appointments", "s.mean_wait_days", "p.p50_wait_days", "p.p90_wait_days")


# ---------------------------------------------------------------- sessions, fills, contacts


def visit_regularity(sessions: DataFrame) -> DataFrame:
    """Mean and sample spread of the day gaps between a patient's consecutive sessions."""
    ordered = OR.neighbour_values(sessions.select("patient_id", "session_ts", "session_id"), ["patient_id"],
                                  ["session_ts", "session_id"], {"session_ts": "_prev_ts"})
    gaps = ordered.select("patient_id", days_between(F.col("session_ts"), F.col("_prev_ts")).alias("gap"))
    out = gaps.groupBy("patient_id").agg(F.count(F.lit(1)).alias("session_count"),
                                         F.avg("gap").alias("mean_gap_days"),
                                         F.stddev_samp("gap").alias("_sd"), F.count("gap").alias("_gaps"))
    return out.select("patient_id", "session_count", "mean_gap_days",
                      F.when(F.col("_gaps") >= 2, F.col("_sd")).alias("gap_stddev_days"))


def refill_gaps(fills: DataFrame) -> DataFrame:
    """Days without medication before the next fill of the same drug class."""
    nxt = OR.neighbour_values(fills, ["patient_id", "drug_class"], ["fill_date", "fill_id"],
                              {"fill_date": "next_fill_date"}, forward=True).where(F.col("next_fill_date").isNotNull())
    gap = F.greatest(F.lit(0), F.date_diff(F.col("next_fill_date"), F.col("fill_date")) - F.col("days_supply"))
    return nxt.select("fill_id", "patient_id", "drug_class", "fill_date", "days_supply", "next_fill_date",
                      gap.cast("int").alias("gap_days"))


def refill_gap_trend(gaps: DataFrame) -> DataFrame:
    """Weekly mean refill gap and share of gaps over a week, per drug class."""
    rows = gaps.where(F.col("gap_days").isNotNull())
    return (rows.groupBy(week_start(F.col("next_fill_date")).alias("week_start"), "drug_class")
            .agg(F.count(F.lit(1)).alias("gaps"), F.avg("gap_days").alias("mean_gap_days"),
                 F.avg((F.col("gap_days") > 7).cast("double")).alias("share_over_7")))


def contact_spike(contacts: DataFrame, at=SPIKE_AT, recent_days: int = 14, window_days: int = 90) -> DataFrame:
    """Recent helpline contact rate against the patient's earlier baseline rate."""
    at_ts = utc_ts(as_utc_datetime(at))
    recent_from = plus_days(at_ts, -recent_days)
    window_from = plus_days(at_ts, -window_days)
    rows = contacts.where(F.col("patient_id").isNotNull() & (F.col("contact_ts") >= window_from)
                          & (F.col("contact_ts") < at_ts))
    out = rows.groupBy("patient_id").agg(
        F.count_if(F.col("contact_ts") >= recent_from).alias("recent"),
        F.count_if(F.col("contact_ts") < recent_from).alias("baseline"))
    recent_rate = F.col("recent") / float(recent_days)
    baseline_rate = F.col("baseline") / float(window_days - recent_days)
    return out.select("patient_id", "recent", "baseline", recent_rate.alias("recent_rate"),
                      baseline_rate.alias("baseline_rate"),
                      F.when(F.col("baseline") > 0, recent_rate / baseline_rate).alias("spike_ratio"))


# ---------------------------------------------------------------- programs and journeys


def first_referrals(referrals: DataFrame) -> DataFrame:
    """Per (patient, program) the earliest referral, with enrolment and index time."""
    first = first_per_key(referrals, ["patient_id", "program"],
                          [F.col("referred_ts").asc(), F.col("referral_id").asc()])
    enrolled = F.coalesce(F.col("enrolled_ts").isNotNull() & (F.col("enrolled_ts") >= F.col("referred_ts")),
                          F.lit(False))
    return first.withColumns({"enrolled": enrolled,
                              "index_ts": F.when(enrolled, F.col("enrolled_ts")).otherwise(F.col("referred_ts"))})


def intervention_lift(referrals: DataFrame, screenings: DataFrame) -> DataFrame:
    """Per program: conversion to enrolment and PHQ-9 change of enrolled minus not enrolled."""
    refs = first_referrals(referrals).select("referral_id", "patient_id", "program", "enrolled", "index_ts")
    valid = screenings.where(valid_phq9(F.col("phq9_score"))).select(
        "patient_id", "event_ts", "event_id", "phq9_score")
    r, s = refs.alias("r"), valid.alias("s")
    after_lo = plus_days(F.col("r.index_ts"), 28)
    after_hi = plus_days(F.col("r.index_ts"), 90)
    before_lo = plus_days(F.col("r.index_ts"), -30)
    in_after = (F.col("s.event_ts") >= after_lo) & (F.col("s.event_ts") <= after_hi)
    in_before = (F.col("s.event_ts") >= before_lo) & (F.col("s.event_ts") <= F.col("r.index_ts"))
    joined = r.join(s, (F.col("r.patient_id") == F.col("s.patient_id")) & (in_after | in_before), "left")
    order = F.struct(F.col("s.event_ts"), F.col("s.event_id"))
    per = joined.groupBy("r.referral_id", "r.program", "r.enrolled").agg(
        F.max_by(F.when(in_after, F.col("s.phq9_score")), F.when(in_after, order)).alias("_after"),
        F.max_by(F.when(in_before, F.col("s.phq9_score")), F.when(in_before, order)).alias("_before"))
    per = per.withColumn("change", (F.col("_after") - F.col("_before")).cast("double"))
    out = per.groupBy("program").agg(
        F.count(F.lit(1)).alias("referrals"), F.count_if("enrolled").alias("enrolled"),
        F.avg(F.when(F.col("enrolled"), F.col("change"))).alias("treated_mean_change"),
        F.avg(F.when(~F.col("enrolled"), F.col("change"))).alias("untreated_mean_change"))
    return out.select("program", "referrals", "enrolled", (F.col("enrolled") / F.col("referrals")).alias(
        "conversion_rate"), "treated_mean_change", "untreated_mean_change",
        (F.col("treated_mean_change") - F.col("untreated_mean_change")).alias("lift"))


def journey_events(screenings: DataFrame, appointments: DataFrame, sessions: DataFrame, fills: DataFrame,
                   contacts: DataFrame, referrals: DataFrame) -> DataFrame:
    """(patient_id, event_ts, kind, source_id, detail) from each cleaned source."""
    def ev(df, ts, kind, sid, detail):
        return df.select("patient_id", ts.alias("event_ts"), F.lit(kind).alias("kind"),
                         F.col(sid).cast("bigint").alias("source_id"), F.col(detail).cast("string").alias("detail"))

    held = appointments.where(F.col("status").isin(*HELD_OR_MISSED) & F.col("valid_schedule"))
    parts = [
        ev(screenings, F.col("event_ts"), "screening", "event_id", "source_system"),
        ev(held, F.col("scheduled_ts"), "appointment", "appointment_id", "status"),
        ev(sessions, F.col("session_ts"), "session", "session_id", "modality"),
        ev(fills, utc_ts_of_date(F.col("fill_date")), "fill", "fill_id", "drug_class"),
        ev(contacts.where(F.col("patient_id").isNotNull()), F.col("contact_ts"), "contact", "contact_id", "channel"),
        ev(referrals.where(F.col("patient_id").isNotNull()), F.col("referred_ts"), "referral", "referral_id",
           "program"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def utc_ts_of_date(d: Column) -> Column:
    """00:00 UTC of a date, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(d).cast("bigint") * 86400)


def patient_journey(events: DataFrame) -> DataFrame:
    """Each patient's events numbered from 1 by time, kind, then source id."""
    numbered = OR.running_total(events.withColumn("_one", F.lit(1)), ["patient_id"],
                                ["event_ts", "kind", "source_id"], "_one", "_seq")
    return numbered.select("patient_id", F.col("_seq").cast("int").alias("seq"),
                           "event_ts", "kind", "source_id", "detail")


# ---------------------------------------------------------------- queries


def _src(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_source(spark, data_dir, name)


def clean_screenings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_screenings(_src(spark, data_dir, "screening_events"))


def refine_appointments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return refine_appointments(_src(spark, data_dir, "appointments"))


def refine_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return refine_sessions(_src(spark, data_dir, "therapy_sessions"))


def refine_medication_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return refine_medication(_src(spark, data_dir, "medication_fills"))


def refine_helpline_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return refine_helpline(_src(spark, data_dir, "helpline_contacts"))


def screening_expectations_query(spark: SparkSession, data_dir: str, now=RULES_NOW) -> DataFrame:
    return screening_expectations(_src(spark, data_dir, "screening_events"), _src(spark, data_dir, "appointments"),
                                  now)


def daily_snapshot_query(spark: SparkSession, data_dir: str, start=SNAPSHOT_START, end=SNAPSHOT_END) -> DataFrame:
    return daily_snapshot(clean_screenings_query(spark, data_dir), start, end)


def score_deltas_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_deltas(daily_snapshot_query(spark, data_dir))


def no_show_ratio_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return no_show_ratio(refine_appointments_query(spark, data_dir))


def no_show_hotspots_query(spark: SparkSession, data_dir: str,
                           min_appointments: int = MIN_PROVIDER_APPOINTMENTS) -> DataFrame:
    return no_show_hotspots(refine_appointments_query(spark, data_dir), min_appointments)


def access_kpis_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_kpis(refine_appointments_query(spark, data_dir))


def wait_time_percentiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return wait_time_percentiles(refine_appointments_query(spark, data_dir))


def visit_regularity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return visit_regularity(refine_sessions_query(spark, data_dir))


def refill_gaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return refill_gaps(refine_medication_query(spark, data_dir))


def refill_gap_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return refill_gap_trend(refill_gaps_query(spark, data_dir))


def contact_spike_query(spark: SparkSession, data_dir: str, at=SPIKE_AT) -> DataFrame:
    return contact_spike(_src(spark, data_dir, "helpline_contacts"), at)


def intervention_lift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervention_lift(_src(spark, data_dir, "program_referrals"), clean_screenings_query(spark, data_dir))


def patient_journey_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_journey(journey_events(
        clean_screenings_query(spark, data_dir), refine_appointments_query(spark, data_dir),
        refine_sessions_query(spark, data_dir), refine_medication_query(spark, data_dir),
        refine_helpline_query(spark, data_dir), _src(spark, data_dir, "program_referrals")))
