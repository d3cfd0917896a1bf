"""Restated marts and deleted orders against reference SQL and full rebuilds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from lakeshore.plans import jobs, orders, restate, restate_sql
from lakeshore.sources import tables as T
from lakeshore.workspace import cut_lineage

DAY = dt.date(2024, 1, 15)


def same(one, other):
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_restated_marts_equal_a_full_rebuild(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lake = restate.lakehouse_before(spark, data_dir, DAY)
    files = {(r.partition, r.path) for r in mart_files(spark, lake.product_mart)}
    changes = restate.restate_marts(spark, lake, DAY)
    assert_same_rows(changes, duck(data_dir), restate_sql.restated_days_sql())
    touched = {r.report_date for r in changes.collect()}
    assert {f for f in files if f[0] not in touched} <= {(r.partition, r.path) for r in mart_files(spark, lake.product_mart)}
    rebuilt = orders.product_daily(jobs.refined_orders(spark, lake)).select(*lake.product_mart.column_names)
    assert touched and same(T.read(spark, lake.product_mart), rebuilt)
    assert restate.restate_marts(spark, lake, dt.date(1999, 1, 1)).isEmpty()


def mart_files(spark, table):
    return (spark.table(table.name).select(F.col(table.partition_by).alias("partition"), F.col("_metadata.file_path").alias("path"))
            .distinct().collect())


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_deleted_orders_leave_all_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lake = restate.published_lakehouse(spark, data_dir)
    notices = spark.read.parquet(f"{data_dir}/order_deletions.parquet")
    done = restate.apply_order_deletions(spark, lake, notices)
    left = jobs.refined_orders(spark, lake)
    assert done["deleted"] > 0
    assert_same_rows(left, duck(data_dir), restate_sql.ORDERS_WITHOUT_DELETED_SQL, ("_silver_ts",))
    assert same(T.read(spark, lake.product_mart), orders.product_daily(left).select(*lake.product_mart.column_names))
    value = orders.customer_ltv(left, jobs.refined_customers(spark, lake)).drop("last_updated_ts")
    assert same(T.read(spark, lake.ltv_mart).drop("last_updated_ts"), value)
    assert restate.apply_order_deletions(spark, lake, notices) == {"deleted": 0, "days": []}


def test_an_order_that_lands_again_returns(spark):
    at = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    stored = spark.createDataFrame([("a", at[0]), ("b", at[2]), ("c", at[1]), (" c", at[1])], "order_id string, _ingestion_ts timestamp")
    notices = spark.createDataFrame([("a", at[0]), ("b", at[1]), ("b", at[1]), ("c", at[0]), ("c", at[3]), (None, at[3])],
                                    "order_id string, _ingestion_ts timestamp")
    assert sorted(r.order_id for r in restate.deleted_orders(stored, notices).collect()) == ["a", "c"]


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_withdrawn_files_give_way_to_what_landed_before(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lake = restate.published_lakehouse(spark, data_dir)
    start = cut_lineage(jobs.refined_orders(spark, lake).drop("_silver_ts"))
    landed = restate.landing_orders(spark, data_dir)
    files = restate.files_of_day(landed, DAY)
    done = restate.withdraw_landing_files(spark, lake, files)
    left = jobs.refined_orders(spark, lake)
    assert done["withdrawn"] == files.count() > 0 and done["removed"] == start.count() - left.count()
    assert_same_rows(left, duck(data_dir), restate_sql.orders_without_files_sql(), ("_silver_ts",))
    assert T.read(spark, lake.raw_orders).join(files, "_source_path", "left_semi").isEmpty()
    assert same(T.read(spark, lake.product_mart), orders.product_daily(left).select(*lake.product_mart.column_names))
    value = orders.customer_ltv(left, jobs.refined_customers(spark, lake)).drop("last_updated_ts")
    assert same(T.read(spark, lake.ltv_mart).drop("last_updated_ts"), value)
    assert restate.withdraw_landing_files(spark, lake, files)["withdrawn"] == 0
    jobs.ingest_batch(spark, lake, landed.join(files.distinct(), "_source_path", "left_semi"), lake.raw_orders)
    jobs.refine_orders(spark, lake, DAY)
    assert same(jobs.refined_orders(spark, lake).drop("_silver_ts"), start)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_every_landed_row_is_accounted_for(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = restate.layer_reconciliation_query(spark, data_dir)
    assert_same_rows(found, duck(data_dir), restate_sql.layer_reconciliation_sql())
    n = {r.measure: r.row_count for r in found.collect()}
    loaded = n["refined_inserted"] + n["refined_updated"]
    assert n["raw_landed"] - n["raw_missing_key"] - n["raw_duplicate"] == loaded > 0
    assert loaded == n["mart_orders"] - n["refined_kept"] + n["refined_other_day"]
