"""Live order tables on small landing files: any arrival order, stops, and repeated batches."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from lakeshore.plans import jobs, live, orders, streams
from lakeshore.plans.lakehouse import create_layers
from lakeshore.sources import tables as T

ORDER = "order_id string, customer_id string, product_id string, quantity int, unit_price double, order_status string, order_ts timestamp, " \
        "_source_path string, _file_format string, _ingestion_ts timestamp, ingestion_date date"
CUSTOMER = "customer_id string, first_name string, last_name string, email string, country string, signup_date date, _source_path string, " \
           "_file_format string, _ingestion_ts timestamp, ingestion_date date"


def order(order_id, status, ordered, landed, product="P1", quantity=1):
    at = dt.datetime(2024, 1, landed, 12)
    return order_id, "C1", product, quantity, 2.5, status, dt.datetime(2024, 1, ordered, 9), "f", "parquet", at, at.date()


def customer(name, landed):
    at = dt.datetime(2024, 1, landed, 1)
    return "C1", name, "Doe", None, "france", None, "f", "parquet", at, at.date()


def bag(df, columns=None):
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def forget_last_commit(checkpoint):
    """As if the last batch had been cut off after its work: the next run repeats it."""
    commits = f"{checkpoint}/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")


def test_live_tables(spark, tmp_path):
    waves = [  # order 1 moves from day 3 to day 4, leaving day 3 empty; its oldest record lands last
        ([order("1", "DELIVERED", 3, 5), order("2", "PENDING", 5, 5)], [customer("Jo", 2)]),
        ([order("1", "DELIVERED", 4, 6, quantity=3), order("2", "DELIVERED", 5, 6, "P2"), order("2", "DELIVERED", 5, 6, "P2")], [customer("Ann", 3)]),
        ([order("1", "PENDING", 3, 3), order("3", "DELIVERED", 4, 4, None)], [customer("Old", 1)]),
    ]
    lake, landing, points = create_layers(spark, str(tmp_path / "live_lake")), str(tmp_path / "landing"), str(tmp_path / "points")

    def run():
        live.run_live(spark, lake, f"{landing}/orders", f"{landing}/customers", points, orders_format="parquet")

    landed = []
    for some, customers in waves:
        spark.createDataFrame(some, ORDER).coalesce(1).write.mode("append").parquet(f"{landing}/orders")
        spark.createDataFrame(customers, CUSTOMER).coalesce(1).write.mode("append").parquet(f"{landing}/customers")
        landed += some
        run()
        raw = spark.createDataFrame(landed, ORDER)
        assert bag(T.read(spark, lake.raw_orders)) == bag(raw)
        refined = orders.latest_orders(raw)
        assert bag(jobs.refined_orders(spark, lake).drop("_silver_ts")) == bag(refined.drop("_silver_ts"))
        assert bag(T.read(spark, lake.product_mart)) == bag(orders.product_daily(refined), lake.product_mart.column_names)
        daily = orders.customer_daily(refined, jobs.refined_customers(spark, lake))
        assert bag(T.read(spark, lake.daily_mart)) == bag(daily, lake.daily_mart.column_names)
    assert {r.full_name for r in T.read(spark, lake.daily_mart).collect()} == {"Ann Doe"}

    tables = (lake.raw_orders, lake.raw_customers, lake.refined_orders, lake.daily_mart, lake.product_mart)
    before = [bag(T.read(spark, table).drop("_silver_ts")) for table in tables]
    for name in ("land-orders", "land-customers", "refine-orders", "refine-customers", "marts"):
        forget_last_commit(f"{points}/{name}")
    run()
    assert [bag(T.read(spark, table).drop("_silver_ts")) for table in tables] == before
    progress = sorted(map(tuple, live.stream_progress(spark, f"{points}/land-orders").collect()))
    assert progress == [(0, 1, 2, 2), (1, 1, 3, 3), (2, 1, 2, 2)]

    # the batch jobs go on from the same raw tables
    jobs.reload_landing_day(spark, lake, spark.createDataFrame(landed, ORDER), lake.raw_orders, "2024-01-05")
    assert bag(T.read(spark, lake.raw_orders)) == bag(spark.createDataFrame(landed, ORDER))


def test_a_day_that_an_order_left_is_rebuilt_after_a_failure(spark, tmp_path, monkeypatch):
    lake, landing, points = create_layers(spark, str(tmp_path / "failing_lake")), str(tmp_path / "landing"), str(tmp_path / "points")

    def run():
        live.run_live(spark, lake, f"{landing}/orders", f"{landing}/customers", points, orders_format="parquet")

    def land(some):
        spark.createDataFrame(some, ORDER).coalesce(1).write.mode("append").parquet(f"{landing}/orders")

    spark.createDataFrame([customer("Jo", 2)], CUSTOMER).write.parquet(f"{landing}/customers")
    land([order("1", "DELIVERED", 3, 5)])
    run()
    land([order("1", "DELIVERED", 4, 6)])

    def fail(*args):
        raise RuntimeError("stopped between the upsert and its announcement")

    with monkeypatch.context() as patch:
        patch.setattr(live, "_announce", fail)
        try:
            live.land_files(spark, f"{landing}/orders", lake.raw_orders, f"{points}/land-orders", "parquet")
            live.refine_orders(spark, lake, f"{points}/refine-orders")
            raise AssertionError("the failure was not reported")
        except Exception as error:
            assert "stopped between" in str(error)
    run()
    assert [r.report_date for r in T.read(spark, lake.product_mart).collect()] == [dt.date(2024, 1, 4)]


def test_refining_many_files_rewrites_each_order_day_once(spark, tmp_path, monkeypatch):
    lake, landing, point = create_layers(spark, str(tmp_path / "many_files")), str(tmp_path / "landing"), str(tmp_path / "point")
    writes, replace = [], T.replace_partitions
    monkeypatch.setattr(T, "replace_partitions", lambda *args, **more: writes.append(replace(*args, **more)) or writes[-1])
    landed = []

    def land(*some):
        for record in some:  # a file each
            spark.createDataFrame([record], ORDER).coalesce(1).write.mode("append").parquet(landing)
        landed.extend(some)

    def run():
        batches = streams.stream_refine_orders(spark, landing, lake, point, "parquet", max_files_per_trigger=1)
        want = orders.latest_orders(spark.createDataFrame(landed, ORDER)).drop("_silver_ts")
        assert bag(jobs.refined_orders(spark, lake), want.columns) == bag(want)
        return len(batches), len(writes)

    land(order("1", "PENDING", 3, 4), order("1", "DELIVERED", 3, 6), order("2", "PENDING", 3, 5))
    assert run() == (3, 1)
    # order 1 moves to another day, order 2's older record must not count, and order 3 is new
    land(order("1", "DELIVERED", 4, 7), order("2", "CANCELLED", 3, 4), order("3", "PENDING", 5, 5), order("3", "DELIVERED", 5, 6))
    assert run() == (4, 2)
    forget_last_commit(point)
    assert run() == (1, 2)
    # a run that stops before its batches are upserted leaves them to the next
    land(order("2", "DELIVERED", 3, 8))
    with monkeypatch.context() as stopped:
        stopped.setattr(streams, "upsert_stored", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    assert run() == (0, 3)
