"""Patient masking, master rows, areas and record linking."""

from __future__ import annotations

import pandas as pd
import pytest

from lakeshore.plans import patients as p
from lakeshore.plans import patients_sql as q

from compare import assert_same_rows, duck

CASES = [
    ("masked_view", p.masked_view_query, q.MASKED_VIEW_SQL),
    ("patient_master", p.patient_master_query, q.patient_master_sql()),
    ("area_vulnerability", p.area_vulnerability_query, q.AREA_VULNERABILITY_SQL),
]


@pytest.mark.parametrize("folder", ["tiny", "small", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[x[0] for x in CASES])
def test_matches_reference_sql(spark, request, folder, name, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)


def _union_find(pdf: pd.DataFrame) -> dict:
    parent = {r: r for r in pdf.record_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for row in pdf.itertuples():
        idents = [("patient_id", row.patient_id), ("national_id", row.national_id),
                  ("phone", None if row.phone is None else row.phone.replace(" ", "")),
                  ("email", None if row.email is None else row.email.strip().lower())]
        for ident in idents:
            if ident[1] is None:
                continue
            if ident in owners:
                a, b = find(owners[ident]), find(row.record_id)
                parent[max(a, b)] = min(a, b)
            else:
                owners[ident] = row.record_id
    groups = {}
    for r in parent:
        groups.setdefault(find(r), []).append(r)
    return {r: (min(g), len(g)) for g in groups.values() for r in g}


@pytest.mark.parametrize("folder", ["tiny", "small", "odd"])
def test_linking_matches_union_find(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    records = spark.read.parquet(f"{data_dir}/patient_records.parquet")
    pdf = records.select("record_id", "patient_id", "national_id", "phone", "email").toPandas()
    pdf = pdf.astype(object).where(pdf.notna(), None)
    want = _union_find(pdf)
    got = {r.record_id: (r.entity_id, r.entity_size) for r in p.link_patient_records(records).collect()}
    assert got == want


def test_linking_chains_and_ignores_order(spark):
    # made-up registrations: 1-2 share a phone, 2-3 an email, 4 stands alone, 5 only NULLs
    rows = [(1, "P-1", None, "555 0101", None), (2, None, None, "5550101", "A@x.test "),
            (3, "P-3", "N9", None, "a@x.test"), (4, "P-4", None, None, None), (5, None, None, None, None)]
    schema = "record_id bigint, patient_id string, national_id string, phone string, email string"
    a = p.link_patient_records(spark.createDataFrame(rows, schema)).collect()
    b = p.link_patient_records(spark.createDataFrame(list(reversed(rows)), schema)).collect()
    got = {r.record_id: (r.entity_id, r.entity_size) for r in a}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}
    assert got == {r.record_id: (r.entity_id, r.entity_size) for r in b}


def test_token_is_stable_and_salted(spark):
    df = spark.createDataFrame([("P-1",)], "patient_id string")
    one = df.select(p.patient_token(df.patient_id, "s1").alias("t")).first().t
    assert one == df.select(p.patient_token(df.patient_id, "s1").alias("t")).first().t
    assert one != df.select(p.patient_token(df.patient_id, "s2").alias("t")).first().t
    import hashlib
    assert one == hashlib.sha256(b"s1:P-1").hexdigest()
