"""Who waits for care, who gets it in time after a crisis, and which customers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.calendar import MICROS_PER_DAY, as_date, as_utc_datetime, days_between, plus_days, utc_date, utc_ts, week_start
from lakeshore.functions.money import money_sum
from lakeshore.operators import ordered as OR
from lakeshore.plans import care as C
from lakeshore.plans import orders as O
from lakeshore.plans.patients import patient_attributes
from lakeshore.workspace import read_source

FOLLOW_UP_DAYS = (7, 30)


def appointment_backlog(refined: DataFrame, end=C.SNAPSHOT_END) -> DataFrame:
    """Appointments booked, ended and still waiting per service line and day, and how long those have waited.

    An appointment ends when it is due, or when it was cancelled before that.
    Only sums per line and day are put in order, so that a busy line needs no
    more memory than a quiet one.
    """
    cancelled = F.least(F.greatest("updated_ts", "booked_ts"), "scheduled_ts")
    ended = F.when(F.col("status") == "cancelled", cancelled).otherwise(F.col("scheduled_ts"))
    booked_at = F.unix_micros("booked_ts").cast("decimal(20,0)")
    changes = refined.where("valid_schedule").select("service_line", F.inline(F.array(
        F.struct(utc_date(F.col("booked_ts")).alias("day"), F.lit(1).alias("booked"), F.lit(0).alias("ended"), booked_at.alias("since")),
        F.struct(utc_date(ended).alias("day"), F.lit(0).alias("booked"), F.lit(1).alias("ended"), (-booked_at).alias("since")))))
    changes = changes.groupBy("service_line", "day").agg(*(F.sum(c).alias(c) for c in ("booked", "ended", "since")))
    last = F.lit(as_date(end))
    quiet = (changes.groupBy("service_line").agg(F.min("day").alias("first")).where(F.col("first") <= last)
             .select("service_line", F.explode(F.sequence("first", last)).alias("day"), F.lit(0).cast("long").alias("booked"),
                     F.lit(0).cast("long").alias("ended"), F.lit(0).cast("decimal(30,0)").alias("since")))
    days = (changes.where(F.col("day") <= last).unionByName(quiet)
            .groupBy("service_line", "day").agg(*(F.sum(c).alias(c) for c in ("booked", "ended", "since"))))
    so_far = Window.partitionBy("service_line").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    waiting = F.sum(F.col("booked") - F.col("ended")).over(so_far)
    midnight = (F.unix_date("day") + 1).cast("decimal(10,0)") * F.lit(MICROS_PER_DAY).cast("decimal(12,0)")
    waited = F.col("waiting").cast("decimal(12,0)") * midnight - F.col("_since")
    return (days.select("service_line", "day", "booked", "ended", waiting.alias("waiting"),
                        F.sum("since").over(so_far).cast("decimal(34,0)").alias("_since"))
            .select("service_line", "day", "booked", "ended", "waiting",
                    F.when(F.col("waiting") > 0, waited.cast("double") / (F.col("waiting") * MICROS_PER_DAY)).alias("mean_days_waited")))


def next_care(contacts: DataFrame, care: DataFrame) -> DataFrame:
    """``contacts(patient_id, at)`` with the time of the patient's first ``care(patient_id, at)`` later than ``at``.

    Care is numbered per patient by a running count; the next one after a
    contact has the number that follows the count at the contact.
    """
    events = (care.select("patient_id", "at").distinct().withColumn("is_care", F.lit(1))
              .unionByName(contacts.select("patient_id", "at").withColumn("is_care", F.lit(0)))
              .withColumn("after_care", 1 - F.col("is_care")))  # care at the very time of a contact isn't later
    counted = OR.running_total(events, ["patient_id"], ["at", "after_care"], "is_care", "number")
    numbered = counted.where("is_care = 1").select("patient_id", "number", F.col("at").alias("care_at"))
    return (counted.where("is_care = 0").select("patient_id", "at", (F.col("number") + 1).alias("number"))
            .join(numbered, ["patient_id", "number"], "left").select("patient_id", "at", "care_at"))


def crisis_follow_up(contacts: DataFrame, appointments: DataFrame, sessions: DataFrame, attributes: DataFrame, end=C.SPIKE_AT) -> DataFrame:
    """Per region, escalated helpline contacts and how many were followed by care within 7 and 30 days.

    ``appointments`` and ``sessions`` are refined.  Contacts of the last 30
    days before ``end`` can't be judged yet and are left out.
    """
    latest = plus_days(utc_ts(as_utc_datetime(end)), -max(FOLLOW_UP_DAYS))
    crises = contacts.where(F.col("escalated") & F.col("patient_id").isNotNull() & (F.col("contact_ts") <= latest))
    care = (appointments.where((F.col("status") == "attended") & F.col("valid_schedule")).select("patient_id", F.col("scheduled_ts").alias("at"))
            .unionByName(sessions.select("patient_id", F.col("session_ts").alias("at"))))
    followed = next_care(crises.select("patient_id", F.col("contact_ts").alias("at")), care)
    days = days_between(F.col("care_at"), F.col("at"))
    rows = followed.join(attributes.select("patient_id", "region"), "patient_id", "left").select(
        "region", F.when(days <= max(FOLLOW_UP_DAYS), days).alias("days"))
    counts = rows.groupBy("region").agg(F.count(F.lit(1)).alias("contacts"), *(
        F.count_if(F.col("days") <= n).alias(f"followed_{n}d") for n in FOLLOW_UP_DAYS))
    c, m = counts.alias("c"), OR.exact_percentiles(rows, ["region"], "days", {"median_days": 0.5}).alias("m")
    return c.join(m, F.col("c.region").eqNullSafe(F.col("m.region")), "left").select(
        "c.region", "contacts", *(f"followed_{n}d" for n in FOLLOW_UP_DAYS),
        *((F.col(f"followed_{n}d") / F.col("contacts")).alias(f"share_{n}d") for n in FOLLOW_UP_DAYS), "median_days")


def customer_retention(orders: DataFrame) -> DataFrame:
    """Of the customers who first bought in a week, how many bought again in each later week, and for how much.

    Purchases are summed per customer and week first, which bounds what a
    customer adds to a window.
    """
    weekly = (orders.where((F.col("order_status") == "DELIVERED") & F.col("order_date").isNotNull())
              .groupBy("customer_id", week_start(F.col("order_date")).alias("week")).agg(money_sum(F.col("total_amount")).alias("revenue")))
    cohorts = weekly.withColumn("cohort_week", F.min("week").over(Window.partitionBy("customer_id")))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    weeks = cohorts.groupBy("cohort_week", later.alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("active"), money_sum(F.col("revenue")).alias("revenue"))
    customers = F.max(F.when(F.col("weeks_later") == 0, F.col("active"))).over(Window.partitionBy("cohort_week"))
    return weeks.withColumn("customers", customers).select(
        "cohort_week", "weeks_later", "customers", "active", (F.col("active") / F.col("customers")).alias("retention"), "revenue")


def appointment_backlog_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The waiting list of every service line, day by day."""
    return appointment_backlog(C.refine_appointments(read_source(spark, data_dir, "appointments")))


def crisis_follow_up_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where people in crisis get care in time, and where they don't."""
    def table(name: str) -> DataFrame:
        return read_source(spark, data_dir, name)

    return crisis_follow_up(table("helpline_contacts"), C.refine_appointments(table("appointments")), C.refine_sessions(table("therapy_sessions")),
                            patient_attributes(table("patient_records"), table("area_context")))


def customer_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of every weekly cohort of customers."""
    return customer_retention(O.latest_orders(read_source(spark, data_dir, "order_landing")))
