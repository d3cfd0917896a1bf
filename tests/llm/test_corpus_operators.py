"""Near copies, mixing, URL rules and vector search against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeshore.llm import exact_search, mixing, near_duplicates, nearest, url_rules


def components(rows):
    """Each id's shingle count and component, by comparing all pairs."""
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {key: key for key in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {key: (len(sets[key]), label[key]) for key in sets}


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_ROWS", 20)  # so that the group of near copies is split
    rng = random.Random(5)
    base = [f"w{rng.randrange(10_000)}" for _ in range(150)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "only three words"), (5, "Only THREE words"), (6, "only three")]
    for i in range(10, 110):
        words = list(base)
        for _ in range(rng.randrange(9)):
            words[rng.randrange(150)] = f"x{rng.randrange(10_000)}"
        rows.append((i, " ".join(words)))
    rows += [(i, " ".join(f"w{rng.randrange(10_000)}" for _ in range(rng.randrange(1, 300)))) for i in range(200, 260)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_rows_that_repeat_a_key(spark):
    one, other, third = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    docs = spark.createDataFrame([(5, one), (5, other), (7, other), (5, one.upper()), (3, one + " z"), (9, third), (9, third), (8, ""), (8, "")],
                                 "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found) == [
        (3, 3, True), (5, 3, False), (5, 3, False), (5, 5, True), (7, 5, False), (8, 8, True), (8, 8, True), (9, 9, True), (9, 9, True)]
    assert sorted(r.text for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()) == sorted([one + " z", other, third, ""])


def test_large_groups_are_copied_in_proportion(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_ROWS", 10)
    groups = spark.range(1000).select(F.lit(1).alias("key"), F.col("id").alias("node"))
    joined = spark.range(1, 996).select(F.col("id").alias("node"), F.lit(1).alias("component"))  # five are in no component
    cells = near_duplicates.cells_of_rest(groups, joined).collect()
    assert len(cells) <= 995 + 5 * 101
    place = {}
    for r in cells:
        place.setdefault(r.node, set()).add(r.cell)
    assert all(place[a] & place[b] for a in (0, 996, 997, 998, 999) for b in range(1000))
    assert near_duplicates.cells_of_rest(groups, spark.range(1000).select(F.col("id").alias("node"), F.lit(0).alias("component"))).isEmpty()


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


@pytest.mark.parametrize("first", [1, 2 ** 63 - 2])
def test_documents_without_a_key(spark, first):
    one, other, third = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(first, one), (None, one), (None, other), (None, other), (None, third), (None, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.doc_id is None, r.n_shingles, r.kept) for r in found).count((True, 0, True)) == 2
    assert len(found) == 7 and sum(r.kept for r in found) == len({r.component_id for r in found}) == 5
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted(r.text or "-" for r in kept) == sorted([one, other, third, "-", "-"])


def test_pipeline_over_whole_documents(spark, tiny):
    encoded = corpus_pipeline.run(spark, tiny)
    known = spark.read.parquet(f"{tiny}/documents.parquet")
    assert 0 < encoded.select("doc_id").distinct().count() <= known.count()
    assert encoded.join(known, "doc_id", "left_anti").isEmpty() and encoded.where("not restored").isEmpty()


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    full, total = {}, share * sum(sizes.values())
    while True:
        free = [s for s in order if s not in full]
        level = (total - sum(full.values())) / (sum(weight[s] for s in free) or 1)
        over = [s for s in free if level * weight[s] > most * sizes[s]]
        if not over:
            return full | {s: level * weight[s] for s in free}
        full |= {s: float(most * sizes[s]) for s in over}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([None, "b", "b", "b", "b", "b", "c", "é", "z"]), "w " * rng.randrange(40)) for i in range(4000)]
    docs = spark.createDataFrame(rows + [(4001, "b", None), (4002, "empty", "")], "doc_id long, source string, text string")
    mixed = mixing.mix_sources(docs.withColumn("size", F.lit("clash"))).collect()
    sizes, taken = {}, {}
    for r in mixed:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert r.taken in (0, r.size, 2 * r.size)
    wanted = targets(sizes)
    assert len(mixed) == 4002
    for r in mixed:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(wanted[r.source])
    for source, target in wanted.items():
        assert abs(taken[source] - target) <= 40
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in mixed}


URLS = {
    "http://a.example.net/en/x": ("example.net/en/", "allow"), "http://example.net/de/": ("net/", "block"), "https://NET/": ("net/", "block"),
    "http://badexample.com/de/1": (None, "allow"), "http://www.Example.com/de/?q": ("example.com/de/", "block"), "http://x.org/fr": (None, "allow"),
    "http://x.org/fr/a/b/c//d": ("org/fr/", "allow"), "http://x.net?y=/": (None, "allow"), "x.net/": (None, "allow"), "": (None, "allow"), None: (None, "allow"),
}


def test_url_rules(spark):
    rows = [(i, url, "clash") for i, url in enumerate(URLS)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    rules = spark.createDataFrame(url_rules.PAGE_RULES, "host string, path string, verdict string")
    judged = url_rules.judge_urls(pages, rules).collect()
    assert len(judged) == len(rows) and all((r.rule, r.verdict) == URLS[r.url] for r in judged)
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'allow' and rule is null").count() == len(rows)
    part = spark.createDataFrame([("net", "/en/x", "block")], "host string, path string, verdict string")
    assert [r.url for r in url_rules.judge_urls(pages, part).where("verdict = 'block'").collect()] == ["http://a.example.net/en/x"] * 2


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 24))
    rows = [(i, [float(x) for x in np.float32(centres[i % 12] + 0.4 * rng.standard_normal(24))]) for i in range(1500)]
    rows[500:540] = [(i, rows[0][1]) for i in range(500, 540)]  # ties
    odd = [(5000, None), (5100, []), (5200, [None] * 24), (5300, [float("nan")] * 24), (5400, [1.0, 2.0])]
    return dict(rows), spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")


def best(rows, score):
    found = {}
    for q in (i for i in rows if i % 100 == 0):
        order = sorted((score(np.array(rows[q]), np.array(v)), i) for i, v in rows.items() if i != q)[:10]
        found[q] = [(i, s) for s, i in order]
    return found


def by_query(result):
    found = {}
    for r in sorted(result.collect()):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def test_exact_search_equals_brute_force(vectors):
    rows, df = vectors
    expected = best(rows, lambda a, b: -int(np.floor(1024 * a) @ np.floor(1024 * b)))
    found = by_query(exact_search.search_products(df, F.col("vec_id") % 100 == 0))
    found.pop(5400, None)
    assert found == {q: [(i, -s) for i, s in near] for q, near in expected.items()}


def test_products_beyond_double_precision():
    rows = np.array([[2.0 ** 40, 1.0], [2.0 ** 40, 2.0], [1.0, 1.0]])
    _, found, scores = exact_search.top_products(rows, np.arange(3), rows[:1], np.array([0]), 1)
    assert found.tolist() == [1] and scores.tolist() == [2 ** 63 - 1]


def test_nearest_finds_most_neighbours_through_buckets(vectors):
    rows, df = vectors
    expected = best(rows, lambda a, b: float(np.sqrt(((a - b) ** 2).sum())))
    result = nearest.search_nearest(df, F.col("vec_id") % 100 == 0)
    found = by_query(result.where("probed").drop("probed"))
    assert len(found) == len(expected)
    hits = sum(len({i for i, _ in near} & {i for i, _ in expected[q]}) for q, near in found.items())
    assert hits >= 0.9 * 10 * len(found)
    assert found[0] == expected[0]  # copies of the query, smallest ids first


def test_nearest_in_a_small_table(spark):
    rng = np.random.default_rng(4)
    rows = {i: [float(x) for x in np.float32(rng.standard_normal(24))] for i in range(0, 500, 100)}
    found = by_query(nearest.search_nearest(spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<float>"), F.lit(True)))
    assert {q: [i for i, _ in near] for q, near in found.items()} == {
        q: [i for i, _ in near] for q, near in best(rows, lambda a, b: float(np.linalg.norm(a - b))).items()}


def test_nearest_to_vectors_far_from_the_others(spark):
    rows = np.random.default_rng(5).standard_normal((3000, 24))
    scale = nearest.typical_distance(rows)
    rows = np.vstack([rows, *(np.full((1, 24), distance * scale / 24 ** 0.5) for distance in (1.5, 2, 10))])
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    found = by_query(nearest.search_nearest(df, F.col("vec_id") >= 3000))
    for q in (3000, 3001, 3002):
        order = np.argsort(np.linalg.norm(rows - rows[q], axis=1), kind="stable")
        assert [i for i, _ in found[q]] == order[1:11].tolist()


def test_searches_of_nothing_and_of_rows_without_an_id(spark):
    df = spark.createDataFrame([(None, [1.0, 2.0]), (1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, 2.0])], "vec_id long, embedding array<double>")
    for search in (nearest.search_nearest, exact_search.search_products):
        assert search(df.limit(0), F.lit(True)).isEmpty()
        found = search(df, F.col("vec_id") == 2).collect()
        assert {r.query_id for r in found} == {2} and sorted(r.vec_id or 0 for r in found) == [0, 1, 1]
