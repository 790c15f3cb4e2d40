"""Hard negatives against exact scores of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmint.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<double>, score string, id long"


def plain_negatives(rows, positives=5, negatives=5):
    rows = sorted({r[0]: r for r in sorted((r for r in rows if None not in r[:3] and all(x is not None and abs(x) < np.inf for x in r[2])), key=lambda r: r[:3], reverse=True)}.values())
    out = set()
    for a in (r for r in rows if r[0] % 10 == 0):
        scored = sorted((-int(sum(x * y for x, y in zip(a[2], b[2], strict=False))), b[0], b[1]) for b in rows if b[0] != a[0])
        for p in [s for s in scored if s[2] == a[1]][:positives]:
            near = [s for s in scored if s[2] != a[1] and 80 * -p[0] <= 100 * -s[0] <= 100 * -p[0]]
            out |= {(a[0], p[1], k + 1, s[1], -p[0], -s[0]) for k, s in enumerate(near[:negatives])}
    return out


@pytest.fixture(scope="module")
def rows():
    """Groups around a few centres, with copies, short vectors and unusable rows."""
    r = random.Random(3)
    centres = [[r.randrange(-40, 40) for _ in range(12)] for _ in range(3)]
    out = [(i, r.choice([0, 1, 1, 1, 2]), [float(x + r.randrange(-9, 9)) for x in centres[i % 3]]) for i in range(400)]
    out += [(i, r.randrange(3), out[7][2]) for i in range(400, 460)]
    out += [(460 + i, 1, [30.0] * i) for i in range(5)] + [out[10], (20, 0, out[11][2])]
    bad = [(500, None, [1.0]), (510, 1, None), (None, 1, [1.0]), (520, 1, [1.0, None]), (530, 1, [float("nan")]), (540, 1, [float("inf")])]
    return out + bad


@pytest.mark.parametrize("blocks", [(4096, 512), (32, 4)])
def test_equals_all_pairs(spark, rows, monkeypatch, blocks):
    monkeypatch.setattr(hn, "BLOCK_ROWS", blocks[0])
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", blocks[1])
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    found = hn.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_negatives(rows)


def test_bounds_hold():
    r = np.random.default_rng(1)
    x, y = np.floor(r.normal(3, 40, (2, 50, 37)))
    for segments in (1, 4, 16, 64):
        a, b = hn.segment_summaries(x, segments), hn.segment_summaries(y, segments)
        half = a.shape[1] // 2
        level, spread = a[:, :half] @ b[:, :half].T, a[:, half:] @ b[:, half:].T
        assert (np.abs(x @ y.T - level) <= spread + 1e-5 * np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1))).all()


def test_no_vectors_or_anchors(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, 1, [1.0], "x", 1)], SCHEMA)
    assert hn.hard_negatives(one, F.col("vec_id") == 2).count() == 0
    assert hn.hard_negatives(one, F.lit(True)).count() == 0
