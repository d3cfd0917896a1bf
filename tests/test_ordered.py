"""Range-split order statistics against brute force over small built rows."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakeshore.operators import ordered as O


def _rows(seed=1, n=2000):
    rnd = random.Random(seed)
    return [(rnd.choice(["a", "b", None]), rnd.choice([None] + [float(x) for x in range(30)]), rnd.randint(0, 1))
            for _ in range(n)]


def _group(pdf, g):
    return pdf[pdf.g.isna()] if g is None else pdf[pdf.g == g]


def test_percentiles_match_numpy(spark):
    rows = _rows()
    pdf = pd.DataFrame(rows, columns=["g", "v", "y"])
    got = O.exact_percentiles(spark.createDataFrame(rows, "g string, v double, y int"), ["g"], "v",
                              {"p50": 0.5, "p90": 0.9}).toPandas()
    assert len(got) == 3
    for _, r in got.iterrows():
        values = _group(pdf, r.g).v.dropna()
        assert r.p50 == np.percentile(values, 50)
        assert abs(r.p90 - np.percentile(values, 90)) < 1e-9


def test_auc_matches_pair_count(spark):
    rows = _rows(2)
    pdf = pd.DataFrame(rows, columns=["g", "v", "y"]).dropna(subset=["v"])
    got = O.auc_by_group(spark.createDataFrame(rows, "g string, v double, y int"), ["g"], "v", "y").toPandas()
    for _, r in got.iterrows():
        sub = _group(pdf, r.g)
        pos, neg = sub[sub.y == 1].v.values, sub[sub.y == 0].v.values
        ref = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
        assert abs(r.auc - ref) < 1e-12


def test_auc_null_without_both_classes(spark):
    df = spark.createDataFrame([("x", 0.1, 1), ("x", 0.2, 1)], "g string, v double, y int")
    assert O.auc_by_group(df, ["g"], "v", "y").collect()[0].auc is None


def test_rank_descending_matches_sql_rank(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "g string, v double, y int")
    got = O.rank_descending(df, "v", "rk").toPandas()
    ref = got.v.rank(method="min", ascending=False, na_option="bottom").astype(int)
    assert (ref == got.rk).all()
    assert len(got) == len(rows)


def test_running_total_spans_partitions(spark):
    # one group much larger than a partition, so its running sum crosses partitions
    df = spark.createDataFrame([("hot", i, 1) for i in range(5000)] + [("cold", i, 2) for i in range(10)],
                               "g string, x int, w int")
    got = O.running_total(df, ["g"], ["x"], "w", "cum", partitions=7).toPandas()
    hot = got[got.g == "hot"].sort_values("x")
    assert list(hot.cum) == list(range(1, 5001))
    cold = got[got.g == "cold"].sort_values("x")
    assert list(cold.cum) == [2 * (i + 1) for i in range(10)]


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_running_total_without_broadcast_offsets(spark, no_broadcast):
    # offsets joined by shuffle: one task may then hold several pieces of one group
    df = spark.createDataFrame([("hot", i, 1) for i in range(3000)] + [("cold", i, 2) for i in range(10)]
                               + [(None, i, 3) for i in range(5)], "g string, x int, w int")
    got = O.running_total(df, ["g"], ["x"], "w", "cum", partitions=7).toPandas()
    hot = got[got.g == "hot"].sort_values("x")
    assert list(hot.cum) == list(range(1, 3001))
    cold = got[got.g == "cold"].sort_values("x")
    assert list(cold.cum) == [2 * (i + 1) for i in range(10)]
    nulls = got[got.g.isna()].sort_values("x")
    assert list(nulls.cum) == [3 * (i + 1) for i in range(5)]


def test_percentiles_without_broadcast_positions(spark, no_broadcast):
    rows = _rows(4)
    pdf = pd.DataFrame(rows, columns=["g", "v", "y"])
    got = O.exact_percentiles(spark.createDataFrame(rows, "g string, v double, y int"), ["g"], "v",
                              {"p0": 0.0, "p25": 0.25, "p100": 1.0}).toPandas()
    assert len(got) == 3
    for _, r in got.iterrows():
        values = _group(pdf, r.g).v.dropna()
        assert r.p0 == values.min() and r.p100 == values.max()
        assert abs(r.p25 - np.percentile(values, 25)) < 1e-9


def test_percent_ranks_match_sql(spark):
    rows = _rows(5, 500) + [("a", 7.5, 0), ("c", 1.0, 0)]
    df = spark.createDataFrame(rows, "g string, v double, y int")
    df.createOrReplaceTempView("pr_rows")
    ref = spark.sql("""SELECT DISTINCT g, v, CASE WHEN COUNT(v) OVER (PARTITION BY g) = 1 THEN 0.0
                              ELSE (RANK() OVER (PARTITION BY g ORDER BY v) - 1) / (COUNT(v) OVER (PARTITION BY g) - 1)
                              END AS ref FROM pr_rows WHERE v IS NOT NULL""").toPandas()
    got = O.percent_ranks(df, ["g"], "v", "pr").toPandas()
    assert len(got) == len(ref)
    both = got.merge(ref, on=["g", "v"], how="outer")
    assert both.pr.notna().all() and both.ref.notna().all()
    assert (abs(both.pr - both.ref) < 1e-12).all()
    assert both[both.g == "c"].pr.tolist() == [0.0]


def _neighbour_rows():
    rnd = random.Random(7)
    rows = [("hot", i, rnd.choice([None, i * 10]), None) for i in range(3000)]
    rows += [(g, i, i, i % 3) for g in ("a", "b", None) for i in range(40)]
    rows += [("c", None, 5, 1), ("c", 1, None, 1), ("d", 9, 9, None)]
    return [(k, g, x, v, y) for k, (g, x, v, y) in enumerate(rows)]


def test_neighbour_values_match_sql_lag_and_lead(spark):
    df = spark.createDataFrame(_neighbour_rows(), "id int, g string, x int, v int, y int")
    df.createOrReplaceTempView("nb_rows")
    ref = spark.sql("""SELECT id, LAG(v) OVER w AS ref_prev, LEAD(v) OVER w AS ref_next,
                              LAG(x) OVER w AS ref_prev_x
                       FROM nb_rows WINDOW w AS (PARTITION BY g ORDER BY x NULLS FIRST, id)""").toPandas()
    for limit in ("10m", "-1"):  # with a broadcast join of the carried values and with a shuffle join
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        prev = O.neighbour_values(df, ["g"], ["x", "id"], {"v": "prev", "x": "prev_x"}, partitions=7)
        both = O.neighbour_values(prev, ["g"], ["x", "id"], {"v": "next"}, forward=True, partitions=5).toPandas().merge(ref, on="id")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        assert len(both) == len(ref)
        for a, b in (("prev", "ref_prev"), ("next", "ref_next"), ("prev_x", "ref_prev_x")):
            assert (both[a].isna() == both[b].isna()).all(), a
            known = both[both[b].notna()]
            assert (known[a].astype(int) == known[b].astype(int)).all(), a


def test_neighbour_values_keep_dates(spark):
    import datetime as dt
    rows = [("p", dt.date(2024, 1, d)) for d in (3, 1, 9)] + [("q", None)]
    df = spark.createDataFrame(rows, "g string, d date")
    got = {(r.g, r.d): r.nd for r in O.neighbour_values(df, ["g"], ["d"], {"d": "nd"}, forward=True).collect()}
    assert got == {("p", dt.date(2024, 1, 1)): dt.date(2024, 1, 3), ("p", dt.date(2024, 1, 3)): dt.date(2024, 1, 9),
                   ("p", dt.date(2024, 1, 9)): None, ("q", None): None}


def test_order_of_events_in_any_session_time_zone(spark, odd):
    """Times that local clocks skip or repeat keep their place."""
    from lakeshore.plans import care

    def rows(query):
        result = query(spark, odd)
        return sorted(tuple(str(v) for v in r) for r in result.select(*[F.unix_micros(c) if t == "timestamp" else F.col(c) for c, t in result.dtypes]).collect())

    queries = (care.patient_journey_query, care.visit_regularity_query)
    expected = [rows(query) for query in queries]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [rows(query) for query in queries] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
