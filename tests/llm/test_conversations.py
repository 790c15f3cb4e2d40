"""Repair of conversations against every possible set of edits. All turns are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from segmint.llm.conversations import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, links string"
GAPS = ["", "u", "a", "ua", "au"]
NAMES = {"u": "user", "a": "assistant"}


def plain_report(rows: list[tuple]) -> dict:
    """Tries every edit of every turn and every insertion of up to two turns in each gap."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    faults, seen = [], set()
    for _, role, text in rows:
        body = (text or "").strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    ways = []
    for (_, role, text), fault in zip(rows, faults, strict=True):
        extra = 5 if fault == "truncated" else 0
        stay = [(extra, "K", (role or " ")[:1], f"{role}:{text}")] + [(1 + extra, "R", r, f"{NAMES[r]}:{text}") for r in "ua"]
        ways.append([(2, "D", "", None)] + (stay if fault not in ("blank", "duplicate") else []))
    best = None
    for edits in itertools.product(*ways):
        for gaps in itertools.product(GAPS, repeat=len(rows) + 1):
            if re.fullmatch("(s?(ua)+)?", "".join(g + e for g, e in zip(gaps, [e[2] for e in edits] + [""], strict=True))):
                cost = sum(e[0] for e in edits) + 5 * sum(map(len, gaps))
                audit = "".join("I" * len(g) + e for g, e in zip(gaps, [e[1] for e in edits] + [""], strict=True))
                lines = [x for g, e in zip(gaps, [e[3] for e in edits] + [None], strict=True) for x in [*(f"{NAMES[c]}:" for c in g), e] if x is not None]
                best = min(best or (cost, audit, lines), (cost, audit, lines))
    turns = [r[0] for r in rows if r[0] is not None]
    initials = [(r[1] or " ")[:1] for r in rows]
    return {
        "gaps": max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)),
        "cost": best[0], "audit": best[1], "repaired_sha256": hashlib.sha256("\n".join(best[2]).encode()).hexdigest(),
    }


@pytest.fixture(scope="module")
def conversations():
    r = random.Random(5)
    found = {i: [(r.choice([None, 1, 2, 3, 7]), r.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), r.choice(["Yes.", "No!", "and then", "Why?\n", " ", None, "x."])) for _ in range(r.choice([1, 2, 3, 3]))] for i in range(60)}
    return found | {None: [(1, "assistant", "Hello.")], 98: [(1, "user", "a."), (1, "user", "a.")]}


def test_report_equals_every_possible_repair(spark, conversations):
    rows = [(c, *row, "x") for c, turns in conversations.items() for row in turns]
    ids = spark.createDataFrame([(c,) for c in conversations] + [(99,), (99,)], "conv_id long")
    found = {row["conv_id"]: row.asDict() for row in repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5), ids).collect()}
    silent = found.pop(99)
    assert silent == {"conv_id": 99, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()}
    assert found == {c: {"conv_id": c, **plain_report(turns)} for c, turns in conversations.items()}


def test_long_conversation_spans_batches(spark):
    """25,000 turns lie in three Arrow batches; one lost answer costs the question before it."""
    turns = [(1, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.", "x") for i in range(25_000) if i != 12_001]
    rows = repair_conversations(spark.createDataFrame(turns, SCHEMA).repartition(4)).where("edits <> 'K' or closing is not null").orderBy("place").collect()
    assert [(r["turn"], r["edits"], r["closing"], r["cost"]) for r in rows] == [(12_000, "D", None, None), (24_999, "K", [], 2)]


def test_no_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(nothing).count() == 0
    assert repair_report(nothing, nothing).count() == 0
