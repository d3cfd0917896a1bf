"""Clinical tables that can leave the clinic: under secret tokens, without identifiers or restricted contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.plans import care as C
from lakeshore.plans.patients import DEFAULT_SECRET, patient_attributes, patient_token
from lakeshore.workspace import cut_lineage, new_run_dir, read_source

RESTRICTED_KINDS = ("contact",)


def tokenized(rows: DataFrame, secret: str) -> DataFrame:
    """``rows`` with a patient's token in place of their id; equal ids have equal tokens in every table."""
    return rows.select(patient_token(F.col("patient_id"), secret).alias("patient_token"), *[c for c in rows.columns if c != "patient_id"])


def raw_ids(published: DataFrame, ids: DataFrame) -> DataFrame:
    """The patient ids among the values of all text columns."""
    texts = [name for name, kind in published.dtypes if kind == "string"]
    values = published.select(F.explode(F.array(*texts)).alias("patient_id")).distinct()
    return values.join(ids, "patient_id", "left_semi")


def publish_deidentified(spark: SparkSession, path: str, events: DataFrame, snapshot: DataFrame, attributes: DataFrame,
                         secret: str) -> dict[str, DataFrame]:
    """Write the ``timeline`` and the ``daily_snapshot`` below the new folder ``path``, and give them as read back.

    ``events`` are those of patient journeys.  Restricted kinds are left out
    before the others are numbered, so that no gap tells of them.  Raises if a
    published value is the id of any patient.
    """
    events = cut_lineage(events)
    journey = C.patient_journey(events.where(~F.col("kind").isin(*RESTRICTED_KINDS))).drop("source_id")
    timeline = journey.join(attributes.select("patient_id", "birth_year", "gender", "region"), "patient_id", "left")
    ids = cut_lineage(events.select("patient_id").union(attributes.select("patient_id")).distinct())
    published = {}
    for name, rows in (("timeline", timeline), ("daily_snapshot", snapshot)):
        tokenized(rows, secret).write.parquet(f"{path}/{name}")
        published[name] = spark.read.parquet(f"{path}/{name}")
        if not raw_ids(published[name], ids).isEmpty():
            raise ValueError(f"{path}/{name} holds patient ids; do not hand it out")
    return published


def publish_deidentified_tables_query(spark: SparkSession, data_dir: str, secret: str = DEFAULT_SECRET) -> DataFrame:
    """The published timeline of all patients."""
    def source(name: str) -> DataFrame:
        return read_source(spark, data_dir, name)

    screenings = C.clean_screenings(source("screening_events"))
    events = C.journey_events(screenings, C.refine_appointments(source("appointments")), C.refine_sessions(source("therapy_sessions")),
                              C.refine_medication(source("medication_fills")), C.refine_helpline(source("helpline_contacts")),
                              source("program_referrals"))
    attributes = patient_attributes(source("patient_records"), source("area_context"))
    return publish_deidentified(spark, new_run_dir(spark, "deidentified"), events, C.daily_snapshot(screenings), attributes, secret)["timeline"]
