"""Order records: cleaning, current state, marts and reports.

Raw order rows carry the landing audit columns.  ``clean_orders`` turns each
into the refined shape; ``latest_orders`` keeps the record of the latest
landing per order id; the marts aggregate the current state per day, customer
and product.

Scale notes
-----------
* Cleaning is a single projection and filter (pushed into the scan).
* The current state is one window with a partial ``WindowGroupLimit`` before
  the shuffle on ``order_id``.
* Columns of a cleaned record that follow from its others are worked out after
  the records have been shuffled, not carried along.
* The daily customer mart shuffles orders once, by day and customer, and
  aggregates (day, customer, product) and then (day, customer) where they lie.
  A customer holding a large share of the rows (a marketplace account) is
  spread by its days.  Customer attributes are joined after aggregation, when
  there is one row per customer and day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions import cleaning as C
from lakeshore.functions.calendar import as_date, utc_date
from lakeshore.functions.money import MONEY, money_mean, money_mean_from, money_sum
from lakeshore.operators.dedup import latest_per_key
from lakeshore.workspace import read_source

# Columns of the refined orders table, in declared order.
REFINED_ORDER_COLUMNS = (
    "order_id", "customer_id", "product_id", "quantity", "unit_price", "total_amount",
    "order_status", "order_date", "order_ts", "_bronze_path", "_silver_ts", "dq_passed",
)
# Columns of the raw (landed) orders table, in declared order.
RAW_ORDER_COLUMNS = (
    "order_id", "customer_id", "product_id", "quantity", "unit_price", "order_status",
    "order_ts", "_source_path", "_file_format", "_ingestion_ts", "ingestion_date",
)
# Landing time kept beside each refined row, for ordering and the sequence guard.
LANDED_AT = "_ingestion_ts"
# After the landing time, ties between two records of one order are broken by
# these cleaned columns, greatest first, NULL lowest.
ORDER_TIE_COLUMNS = (
    "customer_id", "product_id", "quantity", "unit_price", "order_status", "order_ts", "_bronze_path",
)
ORDER_KEY = ("order_id",)

DEFAULT_REPORT_DATE = dt.date(2024, 1, 15)


def _clock(clock: Column | None) -> Column:
    return F.current_timestamp() if clock is None else clock


def _derived_columns(quantity: Column, price: Column, status: Column, order_ts: Column) -> dict[str, Column]:
    """The columns of a cleaned record that follow from its other cleaned columns."""
    return {"total_amount": C.total_amount(quantity, price), "order_date": C.order_date(order_ts),
            "dq_passed": C.quality_flag(price, quantity, status)}


def clean_orders_keeping_landing(raw: DataFrame, clock: Column | None = None) -> DataFrame:
    """``clean_orders`` plus the source row's landing time and day."""
    price = C.clean_price(F.col("unit_price"))
    quantity = C.clean_quantity(F.col("quantity"))
    status = C.normalize_status(F.col("order_status"))
    derived = _derived_columns(quantity, price, status, F.col("order_ts"))
    return (
        raw.dropna(subset=["order_id", "customer_id"])
        .select(
            "order_id", "customer_id", "product_id",
            quantity.alias("quantity"),
            price.alias("unit_price"),
            derived["total_amount"].alias("total_amount"),
            status.alias("order_status"),
            derived["order_date"].alias("order_date"),
            "order_ts",
            F.col("_source_path").alias("_bronze_path"),
            _clock(clock).alias("_silver_ts"),
            derived["dq_passed"].alias("dq_passed"),
            F.col(LANDED_AT),
            F.col("ingestion_date"),
        )
    )


def clean_orders(raw: DataFrame, clock: Column | None = None) -> DataFrame:
    """Every landed record with both keys present, in the refined shape.

    Rows are flagged (``dq_passed``), never dropped for quality; repeated rows stay.
    """
    return clean_orders_keeping_landing(raw, clock).select(*REFINED_ORDER_COLUMNS)


def latest_cleaned_orders(cleaned: DataFrame, keys: Sequence[str] = ORDER_KEY) -> DataFrame:
    """One row per key: greatest landing time, then the tie columns, NULL lowest."""
    derived = _derived_columns(F.col("quantity"), F.col("unit_price"), F.col("order_status"), F.col("order_ts"))
    latest = latest_per_key(cleaned.drop(*derived), keys, (LANDED_AT, *ORDER_TIE_COLUMNS))
    return latest.withColumns(derived).select(*cleaned.columns)


def latest_orders_keeping_landing(raw: DataFrame, clock: Column | None = None) -> DataFrame:
    """Current state per order id, with ``_ingestion_ts`` kept."""
    return latest_cleaned_orders(clean_orders_keeping_landing(raw, clock))


def latest_orders(raw: DataFrame, clock: Column | None = None) -> DataFrame:
    """Current state of every order after all landings (the refined table's content)."""
    return latest_orders_keeping_landing(raw, clock).select(*REFINED_ORDER_COLUMNS)


def _day_filter(df: DataFrame, column: str, days) -> DataFrame:
    if days is None:
        return df.where(F.col(column).isNotNull())
    if isinstance(days, (str, dt.date)):
        days = [days]
    return df.where(F.col(column).isin([as_date(d) for d in days]))


def customer_daily(orders: DataFrame, customers: DataFrame, days=None) -> DataFrame:
    """Daily customer mart: one row per (order day, customer) among ``orders``.

    ``days``: one date, a list of dates, or None for every non-NULL order day.
    ``customers`` is the current customer table (one row per customer_id), or
    has an order_date too and holds each day's own names and countries.
    """
    o = _day_filter(orders, "order_date", days).repartition("order_date", "customer_id")
    delivered = F.col("order_status") == "DELIVERED"
    per_product = o.groupBy("order_date", "customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(delivered).alias("n_delivered"),
        F.count_if(F.col("order_status") == "CANCELLED").alias("n_cancelled"),
        F.sum(F.when(delivered, F.col("total_amount"))).alias("revenue"),
        F.count(F.when(delivered, F.col("total_amount"))).alias("n_revenue"),
        F.sum(F.col("dq_passed").cast("double")).alias("dq_sum"),
        F.count("dq_passed").alias("dq_n"),
    )
    per_customer = per_product.groupBy("order_date", "customer_id").agg(
        F.sum("n").alias("total_orders"),
        F.sum("n_delivered").alias("completed_orders"),
        F.sum("n_cancelled").alias("cancelled_orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("n_revenue").alias("n_revenue"),
        F.sum("dq_sum").alias("dq_sum"),
        F.sum("dq_n").alias("dq_n"),
        # Most rows first, then product id ascending with NULL last.
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("product_id").isNull().alias("null_product"),
                       F.col("product_id").alias("product_id"))).alias("top"),
    )
    keys = [c for c in ("order_date", "customer_id") if c in customers.columns]
    profile = customers.select(*keys, "full_name", "country")
    return (
        per_customer.join(profile, keys, "left")
        .select(
            F.col("order_date").alias("report_date"),
            "customer_id", "full_name", "country",
            "total_orders", "completed_orders", "cancelled_orders",
            F.col("revenue").cast(MONEY).alias("total_revenue"),
            money_mean_from(F.col("revenue"), F.col("n_revenue")).alias("avg_order_value"),
            F.col("top.product_id").alias("top_product_id"),
            F.try_divide(F.col("dq_sum"), F.col("dq_n")).alias("dq_pass_rate"),
        )
    )


def customer_ltv(orders: DataFrame, customers: DataFrame, clock: Column | None = None) -> DataFrame:
    """Lifetime value per customer over all DELIVERED orders, with profile and segment.

    Aggregated before the join, so each customer joins once however many orders it has.
    """
    totals = (
        orders.where(F.col("order_status") == "DELIVERED")
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("lifetime_orders"),
            money_sum(F.col("total_amount")).alias("lifetime_revenue"),
            money_mean(F.col("total_amount")).alias("avg_order_value"),
        )
    )
    profile = customers.select("customer_id", "full_name", "country", "email_domain")
    return totals.join(profile, "customer_id", "left").select(
        "customer_id", "full_name", "country", "email_domain",
        "first_order_date", "last_order_date", "lifetime_orders", "lifetime_revenue", "avg_order_value",
        C.value_segment(F.col("lifetime_revenue")).alias("customer_segment"),
        _clock(clock).alias("last_updated_ts"),
    )


def product_daily(orders: DataFrame, days=None) -> DataFrame:
    """Daily product mart over DELIVERED orders with a revenue rank per day.

    The rank window is partitioned by day, so a backfill ranks every day in
    one job and no day's products leave their own task.
    """
    o = _day_filter(orders, "order_date", days).where(F.col("order_status") == "DELIVERED")
    per_product = o.groupBy("order_date", "product_id").agg(
        F.sum("quantity").alias("units_sold"),
        money_sum(F.col("total_amount")).alias("gross_revenue"),
        F.count(F.lit(1)).alias("order_count"),
        money_mean(F.col("unit_price")).alias("avg_unit_price"),
    )
    rank_window = Window.partitionBy("order_date").orderBy(F.col("gross_revenue").desc_nulls_last())
    return per_product.select(
        F.col("order_date").alias("report_date"),
        "product_id", "units_sold", "gross_revenue", "order_count", "avg_unit_price",
        F.rank().over(rank_window).cast("int").alias("revenue_rank"),
    )


# ---------------------------------------------------------------- reports


def segment_summary(ltv: DataFrame) -> DataFrame:
    """Per value segment: customers, revenue and mean order count, revenue descending."""
    return (
        ltv.groupBy("customer_segment")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            money_sum(F.col("lifetime_revenue")).alias("total_revenue"),
            F.avg(F.col("lifetime_orders").cast("double")).alias("avg_orders"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("customer_segment").asc_nulls_last())
    )


def top_customers(daily: DataFrame, n: int = 10) -> DataFrame:
    """A day's ``n`` customers by delivered revenue (NULL last, then id)."""
    return (
        daily.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_last())
        .limit(n)
        .select("customer_id", "full_name", "country", "total_revenue", "total_orders",
                "completed_orders", "dq_pass_rate")
    )


def top_products(product_day: DataFrame, n: int = 10) -> DataFrame:
    """A day's first ``n`` products by revenue rank, then product id (NULL last)."""
    return (
        product_day.orderBy(F.col("revenue_rank").asc(), F.col("product_id").asc_nulls_last())
        .limit(n)
        .select("product_id", "revenue_rank", "gross_revenue", "units_sold", "order_count", "avg_unit_price")
    )


def status_summary(orders: DataFrame, day=DEFAULT_REPORT_DATE) -> DataFrame:
    """For one order day, per cleaned status: count, amount and pass rate."""
    return (
        _day_filter(orders, "order_date", day)
        .groupBy("order_date", "order_status")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            money_sum(F.col("total_amount")).alias("total_amount"),
            F.avg(F.col("dq_passed").cast("double")).alias("pass_rate"),
        )
        .orderBy("order_date", "order_status")
    )


def landed_by_day_format(raw: DataFrame) -> DataFrame:
    """Raw order rows per landing day and file format, newest day first."""
    return (
        raw.groupBy("ingestion_date", "_file_format")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.col("ingestion_date").desc(), F.col("_file_format").asc())
    )


def landed_by_day(raw: DataFrame) -> DataFrame:
    """Raw rows per landing day, newest first."""
    return (
        raw.groupBy("ingestion_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.col("ingestion_date").desc())
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Raw order rows that landed after their order day, per (landing day, order day).

    Each row names a daily mart that must be restated.
    """
    dated = raw.where(F.col("order_ts").isNotNull()).select(
        "ingestion_date", "order_id", utc_date(F.col("order_ts")).alias("order_date")
    )
    return (
        dated.where(F.col("order_date") < F.col("ingestion_date"))
        .groupBy("ingestion_date", "order_date")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("order_id").alias("orders"))
        .select(
            "ingestion_date", "order_date",
            F.datediff("ingestion_date", "order_date").cast("int").alias("lag_days"),
            "row_count", "orders",
        )
    )


def rejected_orders(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot enter the refined table (NULL order_id or customer_id), with why."""
    oid_null = F.col("order_id").isNull()
    cid_null = F.col("customer_id").isNull()
    reason = (
        F.when(oid_null & cid_null, "order_id and customer_id are null")
        .when(oid_null, "order_id is null")
        .otherwise("customer_id is null")
    )
    return raw.where(oid_null | cid_null).select(*RAW_ORDER_COLUMNS, reason.alias("reason"))


def preview_rows(df: DataFrame, n: int = 5, order: Iterable[Column] | None = None) -> DataFrame:
    """A handful of rows for a quick look; the first ``n`` of ``order`` when given."""
    return (df.orderBy(*order) if order else df).limit(n)


def daily_customer_counts_approx(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per order day (HyperLogLog++), exact row counts."""
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            F.approx_count_distinct("customer_id", rsd).alias("customers_approx"),
            F.count(F.lit(1)).alias("order_count"),
        )
    )


def order_value_quantiles_approx(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of delivered order amounts per order day.

    ``percentile_approx`` keeps a mergeable sketch per group: partial
    aggregation, rank error at most n / ``accuracy``, and returned values are
    always amounts of the group.
    """
    amounts = orders.where((F.col("order_status") == "DELIVERED") & F.col("total_amount").isNotNull())
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        amounts.groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select("order_date", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def heavy_products(orders: DataFrame, share: float = 0.002) -> DataFrame:
    """Products with at least ``share`` of current order rows (NULL product excluded).

    Counted exactly with a partially aggregated ``groupBy``; the total is a
    scalar subquery, so no table is joined to all rows.
    """
    with_product = orders.where(F.col("product_id").isNotNull())
    total = with_product.select(F.count(F.lit(1))).scalar()
    counts = with_product.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows_approx"))
    return counts.where(F.col("rows_approx") >= F.lit(share) * total)


# ---------------------------------------------------------------- queries on a data folder


def _raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "order_landing")


def _current(spark: SparkSession, data_dir: str):
    from lakeshore.plans.customers import latest_customers

    orders = latest_orders(_raw_orders(spark, data_dir))
    customers = latest_customers(read_source(spark, data_dir, "customer_landing"))
    return orders, customers


def clean_orders_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_orders(_raw_orders(spark, data_dir))


def latest_orders_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_orders(_raw_orders(spark, data_dir))


def customer_daily_query(spark: SparkSession, data_dir: str, day=DEFAULT_REPORT_DATE) -> DataFrame:
    orders, customers = _current(spark, data_dir)
    return customer_daily(orders, customers, day)


def customer_ltv_query(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, customers = _current(spark, data_dir)
    return customer_ltv(orders, customers)


def product_daily_query(spark: SparkSession, data_dir: str, day=DEFAULT_REPORT_DATE) -> DataFrame:
    return product_daily(latest_orders(_raw_orders(spark, data_dir)), day)


def segment_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_summary(customer_ltv_query(spark, data_dir))


def top_customers_query(spark: SparkSession, data_dir: str, day=DEFAULT_REPORT_DATE) -> DataFrame:
    return top_customers(customer_daily_query(spark, data_dir, day))


def top_products_query(spark: SparkSession, data_dir: str, day=DEFAULT_REPORT_DATE) -> DataFrame:
    return top_products(product_daily_query(spark, data_dir, day))


def status_summary_query(spark: SparkSession, data_dir: str, day=DEFAULT_REPORT_DATE) -> DataFrame:
    return status_summary(latest_orders(_raw_orders(spark, data_dir)), day)


def landed_by_day_format_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_by_day_format(_raw_orders(spark, data_dir))


def landed_customers_by_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_by_day(read_source(spark, data_dir, "customer_landing"))


def late_arrivals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals(_raw_orders(spark, data_dir))


def enforce_schema_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_orders(_raw_orders(spark, data_dir))


def preview_rows_query(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return preview_rows(_raw_orders(spark, data_dir), n)


def approx_daily_customers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_customer_counts_approx(latest_orders(_raw_orders(spark, data_dir)))


def approx_order_value_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_value_quantiles_approx(latest_orders(_raw_orders(spark, data_dir)))


def approx_top_products_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_products(latest_orders(_raw_orders(spark, data_dir)))
