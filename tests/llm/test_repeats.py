"""Removal of repeated passages against a dictionary of all strings. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from segmint.llm import repeats
from segmint.llm.suffixes import PrefixHashes, equal_classes, sort_suffixes

SCHEMA = "doc_id long, text string, id string, start int"


def plain_removal(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 2, dtype=bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i + 1 : i + 1 + length] = True
        edges = np.flatnonzero(np.diff(gone))
        out.append((len(d), int(gone.sum()), [tuple(x) for x in edges.reshape(-1, 2).tolist()], bytes(b for b, g in zip(d, gone[1:], strict=False) if not g)))
    return out


@pytest.fixture(scope="module")
def texts():
    r = random.Random(8)
    words = ["ka", "lo", "mí", "tu", "re", "sand", "öl", "winter", "ta"]

    def prose(n):
        return " ".join(r.choice(words) + str(r.randrange(30)) for _ in range(n))

    common, long = prose(50), prose(900)
    near = long.split(" ")
    near[100], near[450] = "changed", "twice changed"
    out = [None, "", "short", common, common, "a" * 900, "ab" * 300 + "c", long, " ".join(near), long[:2000] + common + long[2500:]]
    out += [prose(r.randrange(5, 60)) + common[r.randrange(60) :] + prose(r.randrange(5, 60)) for _ in range(60)]
    return out + [prose(200) for _ in range(5)]


@pytest.mark.parametrize("runs", [4096, 7])
def test_equals_a_dictionary_of_all_strings(spark, texts, monkeypatch, runs):
    """Also when the runs at common anchors are dealt in many pieces."""
    monkeypatch.setattr(repeats, "_PIECE_RUNS", runs)
    monkeypatch.setattr(repeats, "_SORTED_BYTES", 1000 * runs)
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, texts[-1], "x", 1), (3, texts[3], "x", 1)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    expected = [(i, *x) for (i, *_), x in zip(rows, plain_removal([r[1] for r in rows], 200), strict=True)]
    key = lambda x: (x[0] is None, x[0] or 0)
    assert sorted(((r["doc_id"], r["n_bytes"], r["removed"], [tuple(s) for s in r["spans"]], bytes(r["kept"])) for r in found), key=key) == sorted(expected, key=key)


def test_scan_blocks_do_not_matter(monkeypatch, texts):
    """Windows of a text longer than a scan block are all covered, once."""
    data = "".join(t or "" for t in texts).encode()
    monkeypatch.setattr(repeats, "_SCANNED_BYTES", 1000)
    runs = list(repeats.anchored_runs(np.frombuffer(data, np.uint8), np.array([0, 0, len(data)]), 200))
    covered = sorted(s + k for _, start, count, *_ in runs for s, n in zip(start.tolist(), count.tolist(), strict=True) for k in range(n))
    assert covered == list(range(len(data) - 199))


def test_suffix_order_is_that_of_the_bytes(texts):
    data = np.frombuffer("".join(t or "" for t in texts[:9]).encode(), np.uint8)
    starts = np.arange(0, len(data) - 50, 3)
    order = sort_suffixes(PrefixHashes(data), starts, np.zeros(len(starts), dtype=np.int64), 50)
    whole = data.tobytes()
    assert [whole[s : s + 50] for s in starts[order]] == sorted(whole[s : s + 50] for s in starts)


def test_hash_collisions_are_noticed(monkeypatch):
    """With a hash that takes all strings for equal, bytes alone decide."""
    data = np.frombuffer(b"0123456789" * 4 + b"0123456789abcdefghij" * 2, np.uint8)
    hashed = PrefixHashes(data)
    hashed.prefix[:] = 0
    starts = np.array([0, 10, 40, 60, 5, 45])
    classes = equal_classes(hashed, starts, np.zeros(6, dtype=np.int64), 20)
    assert classes[0] == classes[1] and classes[2] == classes[3] and len(set(classes.tolist())) == 4


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
