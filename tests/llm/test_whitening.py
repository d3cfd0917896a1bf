"""Whitening against numpy, and tables without anything to whiten."""

from __future__ import annotations

import numpy as np
import pytest

from lakeshore.llm import whitening


def test_whitening_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    monkeypatch.setattr(whitening, "BLOCKS_PER_PART", 4)
    rng = np.random.default_rng(2)
    values = 100_000 + np.floor(300 * rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12))).astype(np.int64)
    values[5] = values[4]
    rows = [(i // 2, list(map(int, v)), "clash") for i, v in enumerate(values)]  # keys repeat
    odd = [(None, None, ""), (7, [], ""), (8, [None] * 12, ""), (9, [1, 2], "")]
    found = whitening.whiten(spark.createDataFrame(rows + odd, "vec_id long, x array<long>, n string").repartition(5), "x", components=3).collect()

    centred = values - values.mean(axis=0)
    spread, axes = np.linalg.eigh(centred.T @ centred / 400)
    expected = {int(d): p for d, p in zip(((400 * values - values.sum(axis=0)) ** 2).sum(axis=1), centred @ axes[:, :-4:-1] / np.sqrt(spread[:-4:-1]))}
    assert len(found) == 400 and {int(r.deviation) for r in found} == set(expected)
    signs = np.sign(np.array(found[0].whitened) * expected[int(found[0].deviation)])
    for r in found:
        assert np.allclose(signs * r.whitened, expected[int(r.deviation)], atol=1e-9)
        assert np.allclose(r.explained, spread[:-4:-1] / spread.sum()) and r.n == 400 and r.identity_error < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [5, 6])], [(1, [5, 6]), (2, [5, 6])]])
def test_nothing_to_whiten(spark, rows):
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, x array<long>"), "x").collect()
    assert [(r.vec_id, r.whitened, int(r.deviation)) for r in found] == [(k, [], 0) for k, x in rows if x]
