import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultkit.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, row string"


def brute_force(rows, every):
    """Every pair scored with plain integers."""
    whole = [(i, label, [math.floor(256 * x) for x in vector]) for i, vector, label, _ in rows
             if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    found = []
    for n, (anchor, label, vector) in enumerate(whole):
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, other_label) for m, (i, other_label, other) in enumerate(whole) if m != n)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            found += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fit, 1)]
    return sorted(found)


@pytest.fixture
def rows():
    """Made-up vectors in three directions and of many lengths, with ties, copies and unusable rows."""
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(3)]
    made = []
    for i in range(400):
        size, centre = draw.choice([0.1, 1, 1, 3]), draw.choice(centres)
        made.append((i, [float(np.float32(size * (c + draw.gauss(0, 0.4)))) for c in centre], draw.randrange(4), "x"))
    made += [(1000 + i, made[7][1], made[7][2] if i % 2 else 3, None) for i in range(40)]
    made += [(2000, None, 1, "x"), (2001, [1.0] * 8, None, "x"), (2010, [math.nan] * 8, 1, "x"), (2011, [1.0, None] * 4, 1, "x"),
             (2012, [math.inf] * 8, 2, "x"), (2020, [0.0] * 8, 2, "x"), (2021, [2.0, 1.0], 2, "x"), (30, made[31][1], 2, "x")]
    return made


@pytest.mark.parametrize("anchor_bytes", [hn.ANCHOR_BYTES, 1024])
def test_equals_comparison_of_all_pairs(spark, rows, anchor_bytes, monkeypatch):
    monkeypatch.setattr(hn, "ANCHOR_BYTES", anchor_bytes)
    monkeypatch.setattr(hn, "_BUCKET_ROWS", 16)
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, 10)


def test_pruned_rows_reach_no_threshold():
    draw = np.random.default_rng(5)
    rows, anchors = draw.integers(-99, 99, (500, 6)), draw.integers(-99, 99, (40, 6))
    exact = anchors @ rows.T
    least = np.sort(exact, axis=1)[:, -4]
    a, r, score = hn.Bucket(rows).reaching(anchors, least)
    assert sorted(zip(a, r, score)) == [(i, j, exact[i, j]) for i, j in zip(*np.nonzero(exact >= least[:, None]))]


def test_no_rows(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_scores_beyond_floating_point_are_exact():
    large = np.array([[1 << 30, 3]])
    assert hn.scores(large, large)[0, 0] == (1 << 60) + 9
