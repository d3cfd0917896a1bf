"""The duplicate report agrees with its reference SQL and with hand counts."""

from __future__ import annotations

import pytest

from lakeshore.plans import duplicates as d
from lakeshore.plans import duplicates_sql as q

from compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["tiny", "small", "odd"])
def test_duplicate_report_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = d.duplicate_report_query(spark, data_dir)
    assert got.count() == len(d.SOURCE_KEYS)
    assert_same_rows(got, duck(data_dir), q.duplicate_report_sql())


def test_duplicate_summary_counts_by_hand(spark):
    rows = [("a", 1, 1.0)] * 3 + [("a", 1, 2.0)]  # three exact copies and a re-send of key a
    rows += [("hot", i, float(i)) for i in range(500)]  # one key holding most rows, all distinct
    rows += [(None, 7, 0.5), (None, 7, 0.5), (None, 8, float("nan")), (None, 8, float("nan"))]
    rows += [("b", None, None)]
    df = spark.createDataFrame(rows, "k string, x int, v double")
    got = d.duplicate_summary(df, "t", ("k",)).first().asDict()
    assert got == {"source_table": "t", "key_columns": "k", "rows": 509, "null_key_rows": 4,
                   "distinct_keys": 4, "repeated_keys": 3, "extra_rows": 505, "exact_copy_rows": 4,
                   "max_copies": 500}


def test_duplicate_summary_of_no_rows(spark):
    df = spark.createDataFrame([], "k string, x int")
    got = d.duplicate_summary(df, "t", ("k", "x")).first().asDict()
    assert got["rows"] == 0 and got["distinct_keys"] == 0 and got["max_copies"] == 0
