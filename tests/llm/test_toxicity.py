"""The toxicity classifier on invented words, and its gradient."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.llm import toxicity


@pytest.fixture(scope="module")
def documents():
    """Made-up texts: what stands for toxic words here is any word that begins with "vexno"."""
    rng = random.Random(3)
    words = ["".join(rng.choice(["ra", "lo", "mi", "te", "su"]) for _ in range(rng.randrange(1, 5))) for _ in range(300)]
    rows = []
    for i in range(600):
        text = [rng.choice(words) for _ in range(rng.randrange(20, 120))]
        if i % 4 == 0:
            for _ in range(2):
                text[rng.randrange(len(text))] = "Vexno" + rng.choice(words)
        rows.append((i, " ".join(text), int(i % 4 == 0), "xx"))
    return rows


def test_held_out_documents_are_told_apart(spark, documents):
    docs = spark.createDataFrame(documents, "doc_id long, text string, toxic int, lang string")
    labels = docs.where("doc_id < 400").select("doc_id", "toxic")
    profiles = {"xx": [ord("a")]}
    model = toxicity.learn_toxicity(docs.select("doc_id", "text", "lang"), labels, profiles)
    odd = spark.createDataFrame([(1000, None, 0, None), (1001, "", 0, None), (1002, "12 %", 0, ""), (1003, "lo " * 30_000 + "vexnora vexnolo", 1, None),
                                 (None, "lo mi", 0, None), (1003, "lo te", 0, None)], docs.schema)
    scored = toxicity.score_toxicity(docs.unionByName(odd).withColumnRenamed("lang", "score"), *model, profiles).collect()
    assert len(scored) == 606 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored)
    new = [r for r in scored if r.doc_id is None or r.doc_id >= 400]
    assert sum(r.predicted == r.toxic for r in new) >= 0.97 * len(new)
    assert {r.predicted for r in scored if r.doc_id in (1000, 1001, 1002)} == {0}


def test_every_labelled_document_teaches(spark, documents, monkeypatch):
    """Training that begins with hardly any documents learns from all the others, in several tasks."""
    monkeypatch.setattr(toxicity, "DOCS_PER_LABEL", 2)
    docs = spark.createDataFrame(documents, "doc_id long, text string, toxic int, lang string")
    many = docs.where("doc_id < 450").crossJoin(spark.range(25)).withColumn("doc_id", F.col("doc_id") * 25 + F.col("id")).drop("id")
    profiles = {"xx": [ord("a")]}
    model = toxicity.learn_toxicity(many, many.select("doc_id", "toxic"), profiles)
    new = toxicity.score_toxicity(docs.where("doc_id >= 450"), *model, profiles).collect()
    assert sum(r.predicted == r.toxic for r in new) >= 0.97 * len(new)


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"), {})
    assert toxicity.score_toxicity(docs, *model, {}).isEmpty()
    some = toxicity.score_toxicity(spark.createDataFrame([(1, "a b")], docs.schema), *model, {}).collect()
    assert 0 <= some[0].score <= 1


def test_scorer_equals_the_network():
    """Long texts are read in parts; the strongest answers must not depend on that."""
    network = toxicity.Network()
    words = toxicity.hashed_words("one two three four five six seven")
    at = network.weights
    inputs = at["words"][words[:, 0]] + at["words"][words[:, 1]]
    pooled = [max(sum(inputs[i + k] @ at[f"filter{w}"][k][:, f] for k in range(w)) for i in range(7))
              for w in toxicity.WIDTHS for f in range(toxicity.FILTERS)]
    expected = np.maximum(np.array(pooled) + at["bias"], 0) @ at["out"] + at["prior"][0]
    scorer = toxicity.Scorer(at)
    assert scorer(words) == pytest.approx(expected, abs=1e-5) and scorer(words, some=2) == pytest.approx(expected, abs=1e-5)
