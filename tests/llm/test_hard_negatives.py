"""Hard negatives against multiplying every pair."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives
from ledgerline.llm.hard_negatives import cover_tree, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, tree long, rank int"


def brute_force(rows):
    valid = [(i, np.floor(256 * np.array(v, np.float32).astype(float)), label) for i, v, label in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, q, label in valid:
        if anchor % 10:
            continue
        scores = sorted((-int(q @ v), i, other) for i, v, other in valid)
        positives = [(i, -s) for s, i, other in scores if other == label and i != anchor][:5]
        for positive, top in positives:
            hard = [(i, -s) for s, i, other in scores if other != label and 80 * top <= -100 * s <= 100 * top][:5]
            out |= {(anchor, positive, rank, i, top, s) for rank, (i, s) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("spread", [0.05, 0.6])
def test_negatives_equal_multiplying_all(spark, monkeypatch, spread):
    chance = np.random.default_rng(2)
    centres = chance.normal(size=(12, 16))
    rows = []
    for i in range(600):
        v = centres[i % 12] + spread * chance.normal(size=16)
        rows.append((i, (v / np.linalg.norm(v) * chance.choice([1, 1, 0.5])).tolist(), int(chance.integers(4))))
    rows += [(600 + i, rows[i][1], rows[i][2]) for i in range(40)]  # equal vectors tie
    rows += [(700, None, 1), (710, [float("nan")] * 16, 1), (720, [None] * 16, 1), (730, rows[0][1], None), (740, [0.0] * 16, 2), (750, [1e30] * 3 + [float("inf")], 1)]
    df = spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA)
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 20)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 8)
    got = {tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()}
    assert got == brute_force(rows) and len(got) > 100
    assert mine_hard_negatives(df.where("false"), F.lit(True)).count() == 0


def test_nodes_cover_their_rows(monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 16)
    chance = np.random.default_rng(4)
    vectors = np.concatenate([chance.normal(size=(500, 8)), np.zeros((100, 8)), chance.normal(size=(300, 8)) * 0.01])
    order, starts, stops, below, centres, radii = cover_tree(vectors)
    assert sorted(order) == list(range(900))
    leaves = np.zeros(900, int)
    for node in range(len(starts)):
        rows = order[starts[node] : stops[node]]
        assert (np.linalg.norm(vectors[rows] - vectors[centres[node]], axis=1) <= radii[node] + 1e-9).all()
        leaves[rows] += below[node] < 0
    assert (leaves == 1).all() and len(starts) > 20


def test_small_groups_do_not_make_the_build_quadratic(monkeypatch):
    """Rows in groups of three, far from each other: a centre for each group would compare all rows with all."""
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 64)
    centres = np.random.default_rng(5).normal(size=(2000, 32))
    reads = []

    class Counted(np.ndarray):
        def __getitem__(self, rows):
            reads.append(np.size(rows))
            return np.asarray(self)[rows]

    cover_tree(np.repeat(centres, 3, axis=0).view(Counted))
    assert sum(reads) < 250 * 6000
