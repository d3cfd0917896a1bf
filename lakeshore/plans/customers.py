"""Customer records: cleaning, current state, version history and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions import cleaning as C
from lakeshore.operators.dedup import latest_per_key
from lakeshore.workspace import read_source

# Columns of the refined customers table, in declared order.
REFINED_CUSTOMER_COLUMNS = (
    "customer_id", "full_name", "email", "email_domain", "country", "country_code", "signup_date", "_silver_ts",
)
# Columns of the raw (landed) customers table, in declared order.
RAW_CUSTOMER_COLUMNS = (
    "customer_id", "first_name", "last_name", "email", "country", "signup_date",
    "_source_path", "_file_format", "_ingestion_ts", "ingestion_date",
)
LANDED_AT = "_ingestion_ts"
# After the landing time, ties are broken by these cleaned columns, greatest first, NULL lowest.
CUSTOMER_TIE_COLUMNS = ("full_name", "email", "country", "signup_date")
CUSTOMER_KEY = ("customer_id",)


def _clock(clock: Column | None) -> Column:
    return F.current_timestamp() if clock is None else clock


def clean_customers_keeping_landing(raw: DataFrame, clock: Column | None = None) -> DataFrame:
    """``clean_customers`` plus the landing time and day of each source row."""
    email = C.normalize_email(F.col("email"))
    country = C.normalize_country(F.col("country"))
    return raw.dropna(subset=["customer_id"]).select(
        "customer_id",
        C.full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        email.alias("email"),
        C.email_domain(email).alias("email_domain"),
        country.alias("country"),
        C.country_prefix(country).alias("country_code"),
        "signup_date",
        _clock(clock).alias("_silver_ts"),
        F.col(LANDED_AT),
        F.col("ingestion_date"),
    )


def clean_customers(raw: DataFrame, clock: Column | None = None) -> DataFrame:
    """Every landed customer record with a customer_id, in the refined shape."""
    return clean_customers_keeping_landing(raw, clock).select(*REFINED_CUSTOMER_COLUMNS)


def latest_cleaned_customers(cleaned: DataFrame, keys=CUSTOMER_KEY) -> DataFrame:
    return latest_per_key(cleaned, keys, (LANDED_AT, *CUSTOMER_TIE_COLUMNS))


def latest_customers_keeping_landing(raw: DataFrame, clock: Column | None = None) -> DataFrame:
    return latest_cleaned_customers(clean_customers_keeping_landing(raw, clock))


def latest_customers(raw: DataFrame, clock: Column | None = None) -> DataFrame:
    """Current state per customer id: the cleaned record of the latest landing."""
    return latest_customers_keeping_landing(raw, clock).select(*REFINED_CUSTOMER_COLUMNS)


def customer_versions(raw: DataFrame) -> DataFrame:
    """Type-2 history: one row per distinct cleaned version with its validity span.

    Per customer and landing day the day's latest record is a load; a load equal
    to the previous one (in the tracked columns, NULL equal to NULL) is skipped.
    The windows run per customer; a customer's history is one row per load day.
    """
    loads = latest_cleaned_customers(
        clean_customers_keeping_landing(raw), keys=("customer_id", "ingestion_date")
    )
    by_time = Window.partitionBy("customer_id").orderBy(F.col(LANDED_AT).asc(), F.col("ingestion_date").asc())
    tracked = F.struct(*[F.col(c) for c in CUSTOMER_TIE_COLUMNS])
    changed = loads.withColumn("_prev", F.lag(tracked).over(by_time)).where(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(tracked)
    )
    numbered = Window.partitionBy("customer_id").orderBy(F.col(LANDED_AT).asc(), F.col("ingestion_date").asc())
    return changed.select(
        "customer_id",
        F.row_number().over(numbered).cast("int").alias("version_no"),
        "full_name", "email", "email_domain", "country", "country_code", "signup_date",
        F.col(LANDED_AT).alias("valid_from"),
        F.lead(LANDED_AT).over(numbered).alias("valid_to"),
        F.lead(LANDED_AT).over(numbered).isNull().alias("is_current"),
    )


def top_countries(customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with the most current customers (NULL is a group)."""
    return (
        customers.groupBy("country")
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy(F.col("customer_count").desc(), F.col("country").asc_nulls_last())
        .limit(n)
    )


# ---------------------------------------------------------------- queries on a data folder


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "customer_landing")


def clean_customers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_customers(_raw(spark, data_dir))


def latest_customers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_customers(_raw(spark, data_dir))


def customer_versions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_versions(_raw(spark, data_dir))


def top_countries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_countries(latest_customers(_raw(spark, data_dir)))
