"""Nightly runs against each night worked out alone from what had landed by then."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.history import HistoryExpired
from lakeshore.plans import customers, jobs, layers, nightly, orders
from lakeshore.sources import tables as T
from lakeshore.workspace import cut_lineage

JANUARY = {day: dt.date(2024, 1, day) for day in range(1, 32)}


def same(one, other):
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def landed_rows(spark):
    """Rows made up for these tests: late orders, changed statuses and days, renamed customers, a night without orders."""
    def stamps(day, hour=1):
        return "file", "avro", dt.datetime(2024, 1, day, hour), JANUARY[day]

    def order(name, customer, day, status, landed, price=10.0, hour=1):
        return name, customer, "p1", 1, price, status, dt.datetime(2024, 1, day, 9), *stamps(landed, hour)

    def customer(name, first, landed):
        return name, first, "Doe", f"{name}@example.com", "de", JANUARY[1], *stamps(landed)

    made_orders = [
        order("a", "c1", 1, "DELIVERED", 1), order("b", "c1", 1, "PENDING", 1), order("c", "c2", 1, "DELIVERED", 1),
        order("b", "c1", 1, "DELIVERED", 2), order("d", "c2", 2, "DELIVERED", 2), order("d", "c2", 2, "DELIVERED", 2, 12.0, hour=3),
        order("c", "c2", 1, "CANCELLED", 3), order("e", "c3", 3, "DELIVERED", 3), order("f", "c1", 2, "DELIVERED", 3),
        order("d", "c2", 14, "CANCELLED", 14), order("e", "c3", 14, "DELIVERED", 14, 7.0), order(None, "c1", 14, "PENDING", 14),
        order("g", None, 14, "PENDING", 14), order("a", "c1", 5, "RETURNED", 14), order("h", "c4", 16, "DELIVERED", 16),
    ]
    made_customers = [customer("c1", "Ann", 1), customer("c2", "Bo", 1), customer("c1", "Anna", 2), customer("c3", "Cy", 12),
                      customer("c2", "Bob", 14), customer("c1", "Annie", 16)]
    return [spark.createDataFrame(rows, ", ".join(f"{name} {kind}" for name, kind in table.columns))
            for rows, table in ((made_orders, layers.new_lakehouse(spark, "types").raw_orders),
                                (made_customers, layers.new_lakehouse(spark, "types").raw_customers))]


def alone(landed_orders, landed_customers, night):
    """One night's rows of the daily mart from all that had landed by then."""
    by_then = F.col("ingestion_date") <= F.lit(night)
    return orders.customer_daily(orders.latest_orders(landed_orders.where(by_then)), customers.latest_customers(landed_customers.where(by_then)), night)


def test_a_backlog_equals_single_nights(spark):
    landed = landed_rows(spark)
    together, single = layers.new_lakehouse(spark, "backlog"), layers.new_lakehouse(spark, "single")
    nights = nightly.run_nights(spark, together, *landed)
    assert nights == [JANUARY[day] for day in (1, 2, 3, 12, 14, 16)]
    for night in nights:
        nightly.run_nights(spark, single, *landed, [night])

    changing = {"_silver_ts", "last_updated_ts", "checked_at"}
    for name in ("raw_orders", "raw_customers", "refined_orders", "refined_customers", "orders_history", "daily_mart", "product_mart",
                 "ltv_mart", "night_reports"):
        one, other = (T.read(spark, getattr(lake, name)).drop(*changing) for lake in (together, single))
        assert one.count() > 0 and same(one, other), name

    mart = jobs.daily_mart(spark, together)
    for night in nights:
        assert same(mart.where(F.col("report_date") == F.lit(night)), alone(*landed, night)), night
    assert {(row.report_date.day, row.full_name) for row in mart.where("customer_id = 'c1'").collect()} == {(1, "Ann Doe")}
    # the customer's only delivery was cancelled on the 14th, so that the value of the 12th stays
    assert T.read(spark, together.ltv_mart).where("customer_id = 'c2'").first().lifetime_revenue == 12


def test_the_last_night_again_changes_no_row(spark):
    landed, lake = landed_rows(spark), layers.new_lakehouse(spark, "again")
    last = nightly.run_nights(spark, lake, *landed)[-1]
    tables = (lake.raw_orders, lake.refined_orders, lake.daily_mart, lake.product_mart, lake.ltv_mart)
    before = [cut_lineage(T.read(spark, table).drop("_silver_ts", "last_updated_ts")) for table in tables]

    def unchanged():
        return all(same(T.read(spark, table).drop("_silver_ts", "last_updated_ts"), rows) for table, rows in zip(tables, before))

    reported = T.read(spark, lake.night_reports).where(F.col("night") == F.lit(last)).select("check_name", "metric", "threshold", "passed")
    counted = ~F.col("check_name").startswith("versions_")  # loads of single tables, which go on
    assert same(reported.where(counted), layers.layer_checks(spark, lake, last).where(counted))
    jobs.refine_orders(spark, lake, last)
    jobs.refine_customers(spark, lake, last)
    jobs.publish_marts(spark, lake, last)
    assert unchanged()
    nightly.run_nights(spark, lake, *landed, [last])
    assert unchanged()
    with pytest.raises(HistoryExpired):
        nightly.run_nights(spark, lake, *landed, [JANUARY[2]])
    assert nightly.run_nights(spark, lake, *landed, [JANUARY[30]]) == []


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_nights_show_only_what_had_landed(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    mart = cut_lineage(nightly.nightly_run_query(spark, data_dir))
    landed = layers.landing_orders(spark, data_dir), layers.landing_customers(spark, data_dir)
    nights = sorted(row.report_date for row in mart.select("report_date").distinct().collect())
    for night in {nights[0], nights[len(nights) // 2], nights[-1]}:
        assert same(mart.where(F.col("report_date") == F.lit(night)), alone(*landed, night)), night
