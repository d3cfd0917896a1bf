"""Jobs keep no second copy of the rows that they write, and clustering finds each value's place."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left

from lakeshore.operators import upsert
from lakeshore.plans import jobs as J
from lakeshore.plans import restate as R
from lakeshore.plans.layers import DEFAULT_NOW, landed_lakehouse, landing_orders, published_lakehouse
from lakeshore.sources import layout as L
from lakeshore.workspace import cut_lineage, read_source


def test_first_load_and_retention(spark, tiny, monkeypatch):
    def refuse(df):
        raise AssertionError("rows are copied")

    lake = landed_lakehouse(spark, tiny, "copies")
    for module in (upsert, J):
        monkeypatch.setattr(module, "cut_lineage", refuse, raising=False)
    done = J.refine_orders(spark, lake)
    assert done["upserted"] == done["rows"] == J.refined_orders(spark, lake).count() > 0
    before = J.orders_history(spark, lake).count()
    J.expire_orders_history(spark, lake, DEFAULT_NOW)
    assert done["rows"] <= J.orders_history(spark, lake).count() < before


def test_deleted_and_withdrawn_orders(spark, tiny, monkeypatch):
    copied = []

    def note(df):
        copied.append(cut_lineage(df))
        return copied[-1]

    monkeypatch.setattr(R, "cut_lineage", note)
    lake = published_lakehouse(spark, tiny)
    deleted = R.apply_order_deletions(spark, lake, read_source(spark, tiny, "order_deletions"))["deleted"]
    assert deleted and all(df.count() <= deleted for df in copied if "order_id" in df.columns)
    copied.clear()
    withdrawn = R.withdraw_landing_files(spark, lake, R.files_of_day(landing_orders(spark, tiny), dt.date(2024, 1, 15)))["withdrawn"]
    assert withdrawn and all(df.count() <= withdrawn for df in copied if "order_id" in df.columns)


def test_places_among_bounds(spark):
    rows = spark.range(500).selectExpr("if(id % 50 = 7, null, id * id % 331) AS v")
    values = sorted(row.v for row in rows.collect() if row.v is not None)
    for bits in (1, 3, 8):
        bounds = sorted({values[i * len(values) // 2 ** bits] for i in range(1, 2 ** bits)})
        found = rows.select("v", L._bucket_ids(rows, "v", bits).alias("place")).collect()
        assert all(row.place == (0 if row.v is None else bisect_left(bounds, row.v)) for row in found)
