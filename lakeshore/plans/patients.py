"""Patient registrations: masking, one conformed row per patient, record linking, areas.

* ``masked_view``: records without direct identifiers, restricted sources hidden.
* ``patient_attributes`` / ``patient_master``: per patient, each attribute from
  the newest record that carries it; the master is keyed by a secret-salted
  SHA-256 token and holds no direct identifier.
* ``link_patient_records``: connected groups of records that share any
  identifier, however long the chain of links between them.
* ``area_vulnerability``: percent ranks of the area indicators combined into
  one index, joined to the patients of each area.  The ranks are taken in
  parallel (no whole-table window), and joins with the area table are left
  to Spark's size-checked automatic broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import ordered as OR
from lakeshore.operators.components import connected_components
from lakeshore.workspace import cut_lineage, read_source

DEFAULT_SECRET = "demo-secret"
RESTRICTED_SOURCES = ("helpline",)


def masked_view(records: DataFrame, restricted=RESTRICTED_SOURCES) -> DataFrame:
    """Registration records for analysts without clearance."""
    name = F.trim(F.col("full_name"))
    email = F.lower(F.trim(F.col("email")))
    at = F.instr(email, "@")
    phone = F.regexp_replace(F.col("phone"), " ", "")
    return records.where(~F.col("source_system").isin(*restricted)).select(
        "record_id", "patient_id", "source_system",
        F.when(F.length(name) > 0, F.upper(F.substring(name, 1, 1))).alias("name_initial"),
        F.year("birth_date").alias("birth_year"),
        "gender",
        F.when(F.col("national_id").isNotNull(), F.concat(F.lit("******"), F.substring("national_id", -4, 4)))
        .alias("national_id_masked"),
        F.when(F.col("phone").isNotNull(), F.concat(F.lit("***"), F.substring(phone, -4, 4))).alias("phone_masked"),
        F.when(at > 0, email.substr(at + 1, F.length(email))).alias("email_domain"),
        "area_code", "updated_ts")


def conformed_gender(c: Column) -> Column:
    """F/FEMALE → F, M/MALE → M, X → X, other text U; NULL stays NULL."""
    g = F.upper(F.trim(c))
    return (F.when(g.isin("F", "FEMALE"), "F").when(g.isin("M", "MALE"), "M").when(g == "X", "X")
            .when(g.isNotNull(), "U"))


def _newest(value: Column) -> Column:
    """The value of the newest record carrying it (greatest updated_ts, then record_id)."""
    order = F.when(value.isNotNull(), F.struct("updated_ts", "record_id"))
    return F.max_by(value, order)


def patient_attributes(records: DataFrame, areas: DataFrame) -> DataFrame:
    """Per patient_id: birth_year, gender, area_code, region and source_count."""
    per = (records.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        _newest(F.col("birth_date")).alias("_birth"),
        _newest(F.col("gender")).alias("_gender"),
        _newest(F.col("area_code")).alias("_area"),
        F.count_distinct("source_system").cast("int").alias("source_count")))
    per = per.select("patient_id", F.year("_birth").alias("birth_year"), conformed_gender(F.col("_gender")).alias(
        "gender"), F.upper(F.trim(F.col("_area"))).alias("area_code"), "source_count")
    regions = areas.select("area_code", "region")
    return per.join(regions, "area_code", "left").select(
        "patient_id", "birth_year", "gender", "area_code", "region", "source_count")


def patient_token(patient_id: Column, secret: str) -> Column:
    """Lower-case hex SHA-256 of ``secret:patient_id``; stable for a given secret."""
    return F.sha2(F.concat(F.lit(secret + ":"), patient_id), 256)


def patient_master(records: DataFrame, areas: DataFrame, secret: str = DEFAULT_SECRET) -> DataFrame:
    """One row per patient keyed by a salted token, without direct identifiers."""
    attrs = patient_attributes(records, areas)
    return attrs.select(patient_token(F.col("patient_id"), secret).alias("patient_token"),
                        "birth_year", "gender", "area_code", "region", "source_count")


# ---------------------------------------------------------------- record linking


def record_identifiers(records: DataFrame) -> DataFrame:
    """(record_id, kind, value) for every non-NULL identifier of a record."""
    kinds = F.array(
        F.struct(F.lit("patient_id").alias("kind"), F.col("patient_id").alias("value")),
        F.struct(F.lit("national_id").alias("kind"), F.col("national_id").alias("value")),
        F.struct(F.lit("phone").alias("kind"), F.regexp_replace(F.col("phone"), " ", "").alias("value")),
        F.struct(F.lit("email").alias("kind"), F.lower(F.trim(F.col("email"))).alias("value")),
    )
    return (records.select("record_id", F.inline(kinds)).where(F.col("value").isNotNull())
            .select("record_id", F.concat_ws("\u0001", "kind", "value").alias("ident")).distinct())


def connected_records(idents: DataFrame, nodes: DataFrame) -> DataFrame:
    """(record_id, entity_id): smallest record id reachable through shared identifiers.

    ``idents`` holds (record_id, ident); ``nodes`` every record_id.  Records
    that share an identifier are all linked with the smallest of them.
    """
    idents = cut_lineage(idents)
    first = idents.groupBy("ident").agg(F.min("record_id").alias("dst"))
    links = idents.join(first, "ident").select(F.col("record_id").alias("src"), "dst")
    return (nodes.select("record_id").join(connected_components(links), F.col("record_id") == F.col("node"), "left")
            .select("record_id", F.coalesce("component", "record_id").alias("entity_id")))


def link_patient_records(records: DataFrame) -> DataFrame:
    """One row per record: its entity (smallest record id of the group) and the group size."""
    entities = connected_records(record_identifiers(records), records.select("record_id"))
    sizes = entities.groupBy("entity_id").agg(F.count(F.lit(1)).cast("int").alias("entity_size"))
    return entities.join(sizes, "entity_id").select("record_id", "entity_id", "entity_size")


# ---------------------------------------------------------------- areas


# area indicators and their direction: +1 when a higher value means more
# vulnerable, -1 when it means less vulnerable
AREA_INDICATORS = {"unemployment_rate": 1, "access_index": -1, "income_index": -1}


def area_index(areas: DataFrame) -> DataFrame:
    """Vulnerability index per area: mean of the non-NULL percent ranks (higher = more vulnerable).

    Each indicator is ranked among the areas that report it, after turning it
    so that larger means more vulnerable; all indicators are ranked in one
    pass as a long table keyed by indicator.
    """
    long = areas.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("indicator"), (F.col(name) * sign).cast("double").alias("value"))
        for name, sign in AREA_INDICATORS.items()])).alias("v")).select("v.*")
    ranks = OR.percent_ranks(long, ["indicator"], "value", "pr")
    ranked = areas.select("area_code", "region", *AREA_INDICATORS)
    prs = []
    for name, sign in AREA_INDICATORS.items():
        pr = f"pr_{name}"
        own = ranks.where(F.col("indicator") == name).select(F.col("value").alias("_value"), F.col("pr").alias(pr))
        ranked = ranked.join(own, (F.col(name) * sign).cast("double") == F.col("_value"), "left").drop("_value")
        prs.append(F.col(pr))
    present = sum((p.isNotNull().cast("int") for p in prs), F.lit(0))
    total = sum((F.coalesce(p, F.lit(0.0)) for p in prs), F.lit(0.0))
    return ranked.select("area_code", "region", F.when(present > 0, total / present).alias("vulnerability_index"))


def area_vulnerability(areas: DataFrame, records: DataFrame) -> DataFrame:
    """Per area: its index and the patients whose conformed area code is that area."""
    index = area_index(areas)
    patients = patient_attributes(records, areas).select("patient_id", "area_code")
    attached = patients.join(index.select("area_code", "vulnerability_index"), "area_code")
    counts = attached.groupBy("area_code").agg(F.count(F.lit(1)).alias("patients"))
    return index.join(counts, "area_code", "left").select(
        "area_code", "region", "vulnerability_index", F.coalesce("patients", F.lit(0)).alias("patients"))


# ---------------------------------------------------------------- queries


def masked_view_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return masked_view(read_source(spark, data_dir, "patient_records"))


def patient_master_query(spark: SparkSession, data_dir: str, secret: str = DEFAULT_SECRET) -> DataFrame:
    return patient_master(read_source(spark, data_dir, "patient_records"), read_source(spark, data_dir, "area_context"),
                          secret)


def link_patient_records_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_patient_records(read_source(spark, data_dir, "patient_records"))


def area_vulnerability_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_vulnerability(read_source(spark, data_dir, "area_context"),
                              read_source(spark, data_dir, "patient_records"))
