"""Risk indicators per patient that follow streams of screenings and helpline contacts.

A patient's indicators depend on few events: the last two valid PHQ-9 scores,
the newest contact, and the contacts of the two weeks before the newest one of
all patients.  That moment only moves forward, so that an event can be
forgotten once it is outside.  Every micro-batch adds its events to those kept,
forgets what no later event can bring back, and writes the indicators anew.
Events can therefore arrive in any order, however late.

Batches write to two folders in turn and read what the batch before left in the
other one.  A batch that is repeated after a failure starts from the same
events as before and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.calendar import MICROS_PER_DAY
from lakeshore.plans.care import valid_phq9
from lakeshore.streaming import files as S
from lakeshore.workspace import path_exists

RECENT_DAYS = 14
PHQ9, LAST_CONTACT, RECENT_CONTACT = "phq9", "last_contact", "recent_contact"
EVENTS = "patient_id string, kind string, at timestamp, id bigint, score int"
INDICATORS = ("patient_id", "phq9_latest", "phq9_ts", "phq9_change", "last_contact_ts", "recent_contacts")
SLOTS = ("even", "odd")


def screening_scores(screenings: DataFrame) -> DataFrame:
    """The valid PHQ-9 scores of known patients, as events."""
    return screenings.where(F.col("patient_id").isNotNull() & valid_phq9(F.col("phq9_score"))).select(
        "patient_id", F.lit(PHQ9).alias("kind"), F.col("event_ts").alias("at"), F.col("event_id").cast("long").alias("id"),
        F.col("phq9_score").cast("int").alias("score"))


def contact_events(contacts: DataFrame) -> DataFrame:
    """The contacts of known patients, each as a possible newest and as a recent one."""
    return contacts.where(F.col("patient_id").isNotNull()).select(
        "patient_id", F.explode(F.array(F.lit(LAST_CONTACT), F.lit(RECENT_CONTACT))).alias("kind"), F.col("contact_ts").alias("at"),
        F.col("contact_id").cast("long").alias("id"), F.lit(None).cast("int").alias("score"))


def still_needed(events: DataFrame) -> DataFrame:
    """The events that indicators depend on, now or after any later event."""
    newest = events.where(F.col("kind") == LAST_CONTACT).agg(F.max(F.unix_micros("at"))).first()[0] or 0
    by_patient = Window.partitionBy("patient_id").orderBy(F.desc("at"), F.desc("id"))
    scores = (events.where(F.col("kind") == PHQ9).withColumn("_place", F.row_number().over(by_patient))
              .where(F.col("_place") <= 2).drop("_place"))
    last = events.where(F.col("kind") == LAST_CONTACT).groupBy("patient_id", "kind").agg(F.max("at").alias("at"))
    recent = events.where((F.col("kind") == RECENT_CONTACT) & (F.unix_micros("at") > newest - RECENT_DAYS * MICROS_PER_DAY))
    return scores.unionByName(last, allowMissingColumns=True).unionByName(recent)


def risk_indicators(needed: DataFrame) -> DataFrame:
    """One row per patient: latest PHQ-9, its time and its change, newest contact, and contacts of the last two weeks."""
    def of(kind: str, value: str | Column) -> Column:
        return F.when(F.col("kind") == kind, value if isinstance(value, Column) else F.col(value))

    order = of(PHQ9, F.struct("at", "id"))
    latest, first = F.max_by("score", order), F.min_by("score", order)
    return needed.groupBy("patient_id").agg(
        latest.alias("phq9_latest"), F.max(of(PHQ9, "at")).alias("phq9_ts"),
        F.when(F.count_if(F.col("kind") == PHQ9) == 2, latest - first).alias("phq9_change"),
        F.max(of(LAST_CONTACT, "at")).alias("last_contact_ts"), F.count_if(F.col("kind") == RECENT_CONTACT).alias("recent_contacts"))


def follow_risk(spark: SparkSession, screenings_landing: str, contacts_landing: str, path: str, checkpoint: str,
                fmt: str = "parquet", trigger: str | None = None, max_files_per_trigger: int | None = None):
    """Start or resume keeping the indicators below ``path`` current with both landing folders."""
    def stream(landing: str, name: str) -> DataFrame:
        schema = S.remembered_schema(spark, landing, fmt, f"{checkpoint}/_schema_{name}")
        return S.file_stream(spark, landing, fmt, schema, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session, slot, other = batch.sparkSession, f"{path}/{SLOTS[batch_id % 2]}", f"{path}/{SLOTS[1 - batch_id % 2]}"
        events = batch.unionByName(session.read.schema(EVENTS).parquet(f"{other}/events")) if batch_id else batch
        still_needed(events).write.mode("overwrite").parquet(f"{slot}/events")
        found = risk_indicators(session.read.schema(EVENTS).parquet(f"{slot}/events"))
        found.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{slot}/indicators")

    events = screening_scores(stream(screenings_landing, "screenings")).unionByName(contact_events(stream(contacts_landing, "contacts")))
    query = S.refine_stream(events, checkpoint, apply, trigger)
    return S.run_to_end(query) if trigger is None else query


def current_indicators(spark: SparkSession, path: str) -> DataFrame:
    """The indicators as the last finished micro-batch left them."""
    done = [spark.read.parquet(f"{path}/{slot}/indicators") for slot in SLOTS if path_exists(spark, f"{path}/{slot}/indicators/_SUCCESS")]
    if not done:
        raise FileNotFoundError(f"no indicators below {path}")
    return max(done, key=lambda found: found.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]).select(*INDICATORS)
