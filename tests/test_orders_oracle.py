"""Order and customer queries agree with their reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from lakeshore.plans import customers as cu
from lakeshore.plans import orders as o
from lakeshore.plans import orders_sql as q

from compare import assert_same_rows, duck

CASES = [
    ("clean_orders", o.clean_orders_query, q.CLEAN_ORDERS_OUT_SQL, ("_silver_ts",)),
    ("latest_orders", o.latest_orders_query, q.LATEST_ORDERS_OUT_SQL, ("_silver_ts",)),
    ("clean_customers", cu.clean_customers_query, q.CLEAN_CUSTOMERS_OUT_SQL, ("_silver_ts",)),
    ("latest_customers", cu.latest_customers_query, q.LATEST_CUSTOMERS_OUT_SQL, ("_silver_ts",)),
    ("customer_daily", o.customer_daily_query, q.customer_daily_sql(), ()),
    ("customer_ltv", o.customer_ltv_query, q.CUSTOMER_LTV_SQL, ("last_updated_ts",)),
    ("product_daily", o.product_daily_query, q.product_daily_sql(), ()),
    ("segment_summary", o.segment_summary_query, q.SEGMENT_SUMMARY_SQL, ()),
    ("top_customers", o.top_customers_query, q.top_customers_sql(), ()),
    ("top_products", o.top_products_query, q.top_products_sql(), ()),
    ("top_countries", cu.top_countries_query, q.TOP_COUNTRIES_SQL, ()),
    ("status_summary", o.status_summary_query, q.status_summary_sql(), ()),
    ("landed_by_day_format", o.landed_by_day_format_query, q.LANDED_BY_DAY_FORMAT_SQL, ()),
    ("landed_customers_by_day", o.landed_customers_by_day_query, q.LANDED_CUSTOMERS_BY_DAY_SQL, ()),
    ("late_arrivals", o.late_arrivals_query, q.LATE_ARRIVALS_SQL, ()),
    ("enforce_schema", o.enforce_schema_query, q.REJECTED_ORDERS_SQL, ()),
    ("customer_versions", cu.customer_versions_query, q.CUSTOMER_VERSIONS_SQL, ()),
]


@pytest.mark.parametrize("folder", ["tiny", "small", "odd"])
@pytest.mark.parametrize("name,query,sql,drop", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, query, sql, drop):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql, drop)
