"""Past states, retention, upkeep, published tables and checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from lakeshore.functions.calendar import utc_ts
from lakeshore.operators import checks
from lakeshore.operators.history import HistoryExpired, state_at_version
from lakeshore.plans import customers, jobs, layers, orders, versions
from lakeshore.plans import versions_sql as q
from lakeshore.sources import tables as T

CASES = [
    ("orders_as_of_version", versions.orders_as_of_version_query, q.orders_as_of_version_sql()),
    ("orders_as_of_time", versions.orders_as_of_time_query, q.orders_as_of_time_sql()),
    ("customers_as_of_time", versions.customers_as_of_time_query, q.customers_as_of_time_sql()),
    ("load_history", versions.load_history_query, q.LOAD_HISTORY_SQL),
    ("previous_version_count", versions.previous_version_count_query, q.PREVIOUS_VERSION_COUNT_SQL),
    ("expire_history", layers.expire_history_query, q.expired_history_sql()),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[case[0] for case in CASES])
def test_matches_reference_sql(spark, odd, name, query, sql):
    assert_same_rows(query(spark, odd), duck(odd), sql, ("_silver_ts",))


def rows(df, *drop):
    return sorted(map(str, df.drop("_silver_ts", "last_updated_ts", *drop).collect()))


@pytest.fixture(scope="module")
def lake(spark, tiny):
    return layers.published_lakehouse(spark, tiny)


def test_versions_count_landing_days_in_any_load_order(spark, tiny):
    lake = layers.new_lakehouse(spark, "late-day")
    raw = layers.landing_orders(spark, tiny).where(F.col("ingestion_date").between("2024-01-03", "2024-01-06"))
    for day in ("2024-01-06", "2024-01-03", "2024-01-05", "2024-01-04"):
        jobs.ingest_batch(spark, lake, raw.where(F.col("ingestion_date") == day), lake.raw_orders)
        jobs.refine_orders(spark, lake, day)
    history = jobs.orders_history(spark, lake)
    assert {(r._version, r.ingestion_date.day) for r in history.select("_version", "ingestion_date").distinct().collect()} == {(1, 3), (2, 4), (3, 5), (4, 6)}
    second = state_at_version(history, orders.ORDER_KEY, 2, jobs.ORDER_SEQUENCE).select(*orders.REFINED_ORDER_COLUMNS)
    assert rows(second) == rows(versions.orders_as_of_version(raw, 2))


def test_upkeep_keeps_contents_and_refuses_expired_states(spark, lake):
    before, late = rows(jobs.refined_orders(spark, lake)), dt.datetime(2024, 3, 26)
    recent = rows(jobs.orders_as_of(spark, lake, late))
    jobs.maintain_orders(spark, lake, dt.datetime(2024, 4, 1))
    assert rows(jobs.refined_orders(spark, lake)) == before and rows(jobs.orders_as_of(spark, lake, late)) == recent
    with pytest.raises(HistoryExpired):
        jobs.orders_as_of(spark, lake, dt.datetime(2024, 3, 24))


def test_described_tables(spark, lake, tiny):
    found = {(r.table_name, r.column_name): r for r in layers.describe_tables(spark, lake).collect()}
    raw = spark.read.parquet(f"{tiny}/order_landing.parquet")
    assert len(found) == 11 + 10 + 12 + 8 + 11 + 7 + 11
    for c, kind in raw.dtypes:
        r = found["raw_orders", c]
        assert (r.data_type, r.is_partition, r.row_count, r.null_count) == (kind, c == "ingestion_date", raw.count(), raw.where(F.col(c).isNull()).count())
    assert found["refined_orders", "total_amount"].data_type == "decimal(18,4)" and found["product_mart", "report_date"].is_partition


def test_fresh_files_get_audit_columns(spark, tiny):
    found, landed = layers.land_fresh_files_query(spark, tiny), spark.read.parquet(f"{tiny}/order_landing.parquet")
    business = list(layers.ORDER_BUSINESS_COLUMNS)
    assert rows(found.select(business)) == rows(landed.select(business))
    stamps = found.select("_file_format", F.date_format("_ingestion_ts", "yyyy-MM-dd HH:mm"), F.col("ingestion_date").cast("string"),
                          F.col("_source_path").endswith("/orders")).distinct().collect()
    assert list(map(tuple, stamps)) == [("avro", "2024-04-01 01:30", "2024-04-01", True)]


def test_a_published_day_is_sorted_within_its_file(spark, lake):
    jobs.publish_marts(spark, lake, "2024-01-15")
    day = spark.read.parquet(f"{lake.daily_mart.location}/report_date=2024-01-15").select("customer_id", F.monotonically_increasing_id().alias("at"))
    ids = [r.customer_id for r in day.orderBy("at").collect()]
    assert ids == sorted(ids) and len(ids) > 1
    report = {r.check_name: r for r in layers.layer_checks(spark, lake, "2024-01-15").collect()}
    assert report["raw_orders_rows"].metric > 0 and report["revenue_gap"].metric == 0 and report["refined_duplicate_rate"].passed
    assert report["overall"].metric == sum(not r.passed for name, r in report.items() if name != "overall")
    empty = {r.check_name: r.passed for r in layers.layer_checks(spark, lake, "1999-01-01").collect()}
    assert not empty["refined_orders_rows"] and not empty["refined_pass_rate"] and empty["raw_null_order_id_rate"] and not empty["overall"]
    with pytest.raises(checks.ValidationFailed, match="refined_orders_rows"):
        checks.require_passed(layers.layer_checks(spark, lake, "1999-01-01"))


def test_lifetime_value_equals_one_upsert_a_day(spark, tiny):
    lake = layers.new_lakehouse(spark, "ltv-days")
    raw = layers.landing_orders(spark, tiny).where(F.col("ingestion_date").between("2024-01-20", "2024-01-25"))
    jobs.ingest_batch(spark, lake, raw, lake.raw_orders)
    jobs.ingest_batch(spark, lake, layers.landing_customers(spark, tiny), lake.raw_customers)
    literal = rows(layers.daily_ltv_upserts(spark, lake))
    assert literal and literal == rows(layers.ltv_as_upserted(raw, layers.landing_customers(spark, tiny)))


def test_added_and_renamed_columns(spark, tiny):
    added = layers.add_column_query(spark, tiny)
    assert rows(added.drop("discount_pct")) == rows(orders.latest_orders_query(spark, tiny)) and added.where("discount_pct is not null").isEmpty()
    renamed = layers.rename_column_query(spark, tiny).withColumnRenamed("country_prefix", "country_code")
    assert rows(renamed) == rows(customers.latest_customers_query(spark, tiny))


def test_freshness(spark):
    now = dt.datetime(2024, 4, 1)
    made = spark.createDataFrame([(now - dt.timedelta(hours=49),), (now - dt.timedelta(hours=47),)], "at timestamp")
    found = checks.freshness([("new", made, "at"), ("old", made.limit(1), "at"), ("none", made.limit(0), "at")], utc_ts(now), 48.0).collect()
    assert [(r.source, r.lag_hours, r.passed) for r in found] == [("new", 47.0, True), ("old", 49.0, False), ("none", None, False)]


def test_rules_that_drop_and_rules_that_count(spark):
    made = spark.createDataFrame([(1,), (30,), (None,)], "score int")
    kept, dropped = checks.expect_or_drop(made, "invalid", F.col("score") <= 27)
    assert [r.score for r in kept.collect()] == [1] and dropped.get == {"invalid": 2}
    everything, counted = checks.expect(made, "invalid", F.col("score") <= 27)
    assert len(everything.collect()) == 3 and counted.get == {"invalid": 2}


def test_a_required_column_must_have_values(spark, lake):
    with pytest.raises(Exception, match="must not be NULL"):
        T.append(spark.createDataFrame([(None, "c")], "order_id string, customer_id string"), lake.refined_orders)
