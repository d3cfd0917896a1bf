"""Landing, refinement, record linking and table layout on small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeshore.functions.calendar import plus_days, utc_ts
from lakeshore.operators.components import connected_components
from lakeshore.plans import customers, jobs, layers, orders, patients
from lakeshore.sources import layout
from lakeshore.sources import tables as T
from lakeshore.streaming import files


def same_rows(one, other, columns):
    a, b = one.select(columns), other.select(columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(0, 700)]
    star = [(1000, i) for i in range(1001, 1200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(chain + star + [(5, None), (2000, 2000)], "src long, dst long")).collect()))
    assert found == {i: 0 for i in range(701)} | {i: 1000 for i in range(1000, 1200)}


def test_records_link_over_any_chain(spark):
    # made up for the test: each record shares its phone with one neighbour and its email with the other
    rows = [(i, None, None, f"+1 {i // 2}", f"p{(i + 1) // 2}@example.com") for i in range(400)] + [(900, None, None, None, None)]
    records = spark.createDataFrame(rows, "record_id long, patient_id string, national_id string, phone string, email string")
    found = {r.record_id: (r.entity_id, r.entity_size) for r in patients.link_patient_records(records).collect()}
    assert found == {i: (0, 400) for i in range(400)} | {900: (900, 1)}


def test_days_are_24_hours_in_any_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = utc_ts("2024-04-01")
        hours = spark.range(1).select(((F.unix_micros(at) - F.unix_micros(plus_days(at, -30))) / 3.6e9).alias("h")).first().h
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert hours == 720


def test_refined_tables_hold_the_current_state(spark, odd):
    refined, current = layers.refine_orders_query(spark, odd), orders.latest_orders_query(spark, odd)
    keys = ["order_id", "customer_id", "order_status", "order_date"]
    assert refined.count() > 0 and same_rows(refined, current, keys)
    refined, current = layers.refine_customers_query(spark, odd), customers.latest_customers_query(spark, odd)
    assert refined.count() > 0 and same_rows(refined, current, ["customer_id", "email", "country"])


@pytest.mark.parametrize("query", [layers.ingest_orders_batch_query, layers.reload_landing_day_query])
def test_raw_orders_equal_what_landed(spark, odd, query):
    landed = spark.read.parquet(f"{odd}/order_landing.parquet")
    assert same_rows(query(spark, odd), landed, ["order_id", "order_status", "_source_path", "ingestion_date"])


def test_clustering_narrows_the_files(spark, tmp_path):
    rows = spark.range(4000).select((F.col("id") % 2).cast("string").alias("day"), F.xxhash64("id").alias("value"))
    name = "clustering_test"
    columns = (("value", "bigint"), ("day", "string"))
    table = T.Table(name, str(tmp_path / name), columns, "day")
    rows.repartition(4).write.partitionBy("day").option("path", table.location).format("parquet").saveAsTable(name)
    before, files = layout.overlap_depth(spark, table, "value"), layout.file_count(spark, table)
    layout.cluster(spark, table, ["value"])
    spark.catalog.refreshTable(name)
    assert layout.overlap_depth(spark, table, "value") < before and layout.file_count(spark, table) <= files
    assert same_rows(spark.table(name), rows, ["day", "value"])


def test_streams_count_every_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    spark.range(60).select(F.when(F.col("id") % 3 > 0, "p").alias("patient_id"), F.col("id").alias("phq9_score")).repartition(6).write.parquet(landing)
    schema = spark.read.parquet(landing).schema
    with T.session_conf(spark, "spark.sql.streaming.numRecentProgressUpdates", "2"):
        landed = files.run_to_end(files.land_files(spark, landing, "parquet", str(tmp_path / "raw"), str(tmp_path / "c1"), max_files_per_trigger=1))
        stream = files.curated_screenings(files.file_stream(spark, landing, "parquet", schema, 1), ["phq9_score"], lambda c: c < 28)
        query = files.write_table_stream(stream, str(tmp_path / "curated"), str(tmp_path / "c2"))
        files.run_to_end(query)
    assert len([n for n in landed if n]) == 6 and sum(landed) == 60
    assert files.observed_totals(query, "dropped", "kept") == {"dropped_null_patient": 20, "kept_invalid_phq9": 22}


def test_clustering_keeps_the_number_of_files(spark, tmp_path):
    rows = spark.range(30_000).select(F.xxhash64("id").alias("value"), F.when(F.col("id") % 3 > 0, "a").otherwise("b").alias("day"))
    table = T.Table("many_files_test", str(tmp_path / "many"), (("value", "bigint"), ("day", "string")), "day")
    rows.repartition(300).write.partitionBy("day").option("path", table.location).format("parquet").saveAsTable(table.name)
    layout.cluster(spark, table, ["value"])
    spark.catalog.refreshTable(table.name)
    assert layout.file_count(spark, table) > 0.95 * 600 and layout.overlap_depth(spark, table, "value") < 1.5
    assert same_rows(spark.table(table.name), rows, ["day", "value"])


def test_clustered_mart_has_less_overlap(spark, small):
    lake = layers.scattered_marts(spark, small)
    columns, rows = ["customer_id", "top_product_id"], jobs.daily_mart(spark, lake).count()
    before = [layout.overlap_depth(spark, lake.daily_mart, c) for c in columns]
    assert layout.cluster(spark, lake.daily_mart, columns)["partitions"]
    after = [layout.overlap_depth(spark, lake.daily_mart, c) for c in columns]
    assert all(a < b for a, b in zip(after, before)), (before, after)
    assert jobs.daily_mart(spark, lake).count() == rows


def test_compaction_reports_fewer_files(spark, tiny):
    lake = layers.compacted_lakehouse(spark, tiny)
    log = jobs.versions(spark, lake, lake.refined_orders).first()
    assert log.operation == "COMPACT" and log.files_before > log.files_after == layout.file_count(spark, lake.refined_orders)


def test_rows_are_appended_without_a_shuffle(spark, tmp_path):
    T.create_database(spark, "landing_test", str(tmp_path / "db"))
    table = T.create_table(spark, T.Table("landing_test.days", str(tmp_path / "days"), (("value", "bigint"), ("day", "string")), "day"))
    assert T.append(spark.range(0, 30, 1, 3).select(F.col("id").alias("value"), F.lit("one").alias("day")), table) == 30
    assert layout.file_count(spark, table) == 3  # one from each task that read rows


def landed_orders(spark):
    return spark.range(8).selectExpr(
        "concat('o', id % 4) AS order_id", "concat('c', id % 2) AS customer_id", "concat('p', id % 4) AS product_id", "int(id) AS quantity",
        "2.5D AS unit_price", "' delivered' AS order_status", "timestamp_seconds(86400 * (id % 4)) AS order_ts", "'orders.avro' AS _source_path",
        "'avro' AS _file_format", "timestamp_seconds(1000000 + id) AS _ingestion_ts", "date'1970-01-12' AS ingestion_date")


def test_columns_that_follow_from_others_are_not_shuffled(spark):
    current = orders.latest_orders(landed_orders(spark))
    plan = current._jdf.queryExecution().executedPlan().toString()
    shuffled = plan[plan.index("Exchange"):]  # a plan names what runs last first
    assert not [column for column in ("total_amount", "order_date", "dq_passed") if column in shuffled]
    found = {r.order_id: (float(r.total_amount), r.order_date.day, r.dq_passed) for r in current.collect()}
    assert found == {f"o{i}": (2.5 * (i + 4), i + 1, True) for i in range(4)}


def test_the_daily_mart_shuffles_orders_once_before_the_profiles(spark):
    profiles = spark.range(2).selectExpr("concat('c', id) AS customer_id", "'Ada' AS full_name", "'Peru' AS country")
    with T.session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        mart = orders.customer_daily(orders.clean_orders(landed_orders(spark)), profiles)
        plan = mart._jdf.queryExecution().executedPlan().toString()
        found = {(r.report_date.day, r.customer_id): (r.total_orders, float(r.total_revenue), r.top_product_id) for r in mart.collect()}
    assert plan.count("Exchange hashpartitioning") == 3  # orders, and both sides of the join with the profiles
    assert found == {(i + 1, f"c{i % 2}"): (2, 2.5 * (2 * i + 4), f"p{i}") for i in range(4)}


def test_only_partitions_with_needless_files_are_compacted(spark, tmp_path):
    T.create_database(spark, "upkeep_test", str(tmp_path / "db"))
    table = T.create_table(spark, T.Table("upkeep_test.days", str(tmp_path / "days"), (("value", "bigint"), ("day", "string")), "day"))
    T.append(spark.range(10).select(F.col("id").alias("value"), F.lit("whole").alias("day")).coalesce(1), table)
    T.append(spark.range(0, 30, 1, 3).select(F.col("id").alias("value"), F.lit("scattered").alias("day")), table)

    def paths():
        return {row.file_path for row in layout.file_stats(spark, table).where("partition = 'whole'").collect()}

    before = paths()
    assert layout.compact(spark, table) == {"strategy": "binpack", "files_before": 4, "files_after": 2}
    assert paths() == before and T.read(spark, table).count() == 40
    assert layout.compact(spark, table)["files_after"] == 2
