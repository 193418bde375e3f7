"""Hard negatives against a loop over all pairs."""

from __future__ import annotations

import math
import random

import pytest

from hydromart.llm import hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int, score string"


def plain_negatives(rows, positives=5, negatives=3):
    good = {(i, y, tuple(math.floor(256 * x) for x in v)) for i, v, y, *_ in rows
            if i is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, label, q in good:
        if anchor % 50:
            continue
        scored = sorted((-sum(a * b for a, b in zip(q, v)), i, y) for i, y, v in good if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p][:negatives]
            out += [(anchor, positive, n, i, -p, -s) for n, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


def mined(vectors):
    rows = hard_negatives.labelled_vectors(vectors)
    return sorted(map(tuple, hard_negatives.mine(rows, rows.where("vec_id % 50 = 0")).collect()))


def test_negatives_of_all_vectors(spark, odd_root):
    vectors = spark.read.parquet(f"{odd_root}/embeddings.parquet")
    expected = plain_negatives([(r.vec_id, r.embedding, r.label) for r in vectors.collect()])
    assert expected and mined(vectors) == expected


@pytest.mark.parametrize("tile", [3, 512])
def test_ties_repeats_and_odd_rows_in_several_blocks(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 2)
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    pick = random.Random(tile)
    # few different components, so that many scores are equal
    rows = [(10 * i, [pick.choice([-0.5, 0.0, 0.5, 0.75, 1.0]) for _ in range(3)], pick.choice([0, 0, 1, 2]), "x")
            for i in range(60)]
    rows += rows[:5] + [(50, None, 1, "x"), (100, [1.0, None, 1.0], 1, "x"), (150, [math.nan] * 3, 0, "x"),
                        (None, [1.0] * 3, 0, "x"), (200, [1.0] * 3, None, "x"), (7, [1.0], 0, "x"), (650, [], 1, "x")]
    expected = plain_negatives(rows)
    assert len(expected) > 20 and mined(spark.createDataFrame(rows, VECTORS)) == expected


def test_tables_without_anchors(spark):
    one = spark.createDataFrame([(1, [1.0], 0, "x")], VECTORS)
    assert mined(one) == mined(one.where("false")) == mined(one.withColumn("vec_id", one.vec_id * 50)) == []
