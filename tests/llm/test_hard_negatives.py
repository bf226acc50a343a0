"""Hard negatives against all scores computed, and how early a walk ends."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from newsloom.llm import hard_negatives as module
from newsloom.llm.hard_negatives import hard_negatives, upper_bounds, walk

COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def _expected(ids, labels, x, anchors):
    rows = []
    for a in anchors:
        score = x @ x[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fit = [i for i in order if labels[i] != labels[a]
                   and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            rows += [(ids[a], ids[p], rank + 1, ids[n], score[p], score[n])
                     for rank, n in enumerate(fit)]
    return sorted(tuple(map(int, r)) for r in rows)


def test_hard_negatives_equal_all_pairs_compared(spark, monkeypatch):
    monkeypatch.setattr(module, "SLICE_ROWS", 30)
    monkeypatch.setattr(module, "STEP", 40)
    draw = np.random.default_rng(4)
    x = np.rint(draw.normal(size=(1500, 8)) * 6 + draw.normal(size=(10, 8)).repeat(150, 0) * 12)
    x[200:500] = x[200]
    x[700:705] = 0
    ids, labels = np.arange(1500) * 3 - 600, draw.integers(0, 4, 1500)
    rows = [(int(i), int(c), v.tolist()) for i, c, v in zip(ids, labels, x, strict=True)]
    odd = [(9001, None, x[0].tolist()), (9002, 1, None), (9003, 1, [float("nan")] * 8),
           (9004, 1, [1.0]), (9005, 1, [None] * 8), (None, 1, x[0].tolist()), rows[7]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")
    asked = vectors.where(F.pmod("vec_id", F.lit(15)) == 0)
    found = hard_negatives(vectors, asked).toPandas()
    got = sorted(map(tuple, found[COLUMNS].astype(int).to_numpy()))
    assert got == _expected(ids, labels, x, np.flatnonzero(ids % 15 == 0))
    assert hard_negatives(vectors.limit(0), asked).count() == 0
    assert hard_negatives(vectors, asked.limit(0)).count() == 0


def test_a_walk_ends_early_where_directions_differ():
    draw = np.random.default_rng(5)
    directions = np.eye(16)[:8].repeat(5000, 0) + draw.normal(size=(40_000, 16)) * 0.02
    lengths = np.sqrt((directions ** 2).sum(axis=1))
    units = directions / lengths[:, None]
    members = units[:20]
    bounds = upper_bounds(units[:20].mean(axis=0), members, units, lengths)
    assert np.all(bounds >= (units[:20] @ directions.T).max(axis=0))
    wants = pd.DataFrame({"anchor": range(20), "own": range(20), "label": 0, "low": -np.inf,
                          "high": np.inf})
    read = []

    class Counting(np.ndarray):
        def __getitem__(self, item):
            read.append(len(item))
            return np.asarray(super().__getitem__(item))

    ids, labels = np.arange(40_000), np.zeros(40_000, int)
    best = walk(members, wants, directions.view(Counting), ids, labels, bounds, 5, True)
    assert sum(read) < 10_000
    for a, own in best.groupby("want"):
        score = directions @ members[a]
        score[a] = -np.inf
        assert set(own["vec_id"]) == set(np.argsort(-score)[:5])
