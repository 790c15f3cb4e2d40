"""Repair of damaged conversations, streamed turn by turn.

A repaired conversation is an optional system turn followed by pairs of a user and an assistant
turn, or is empty. Blank and repeated turns are deleted. Any other turn is kept, given the role
of user or assistant, or deleted; empty turns may be inserted. ``COSTS`` prices each edit, and a
turn that stays although it breaks off costs extra. The cheapest edits win; of equally cheap ones
those whose initials, read in order, come first in the alphabet.

The turns are dealt out by conversation and sorted, so a task reads each conversation as a
stream. It carries only the best cost for each state of the automaton and writes back pointers,
one small integer a turn. Spark sorts these backwards, on disk if they are many, and a second
stream follows them from the last turn to the first. Memory does not depend on the length of a
conversation.

Turns are read by turn number, nulls first, and within one number by role and text. A null text
is blank; a null or unknown role must be replaced. Turns without a conversation id form one
conversation. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# States: nothing yet, or the role of the last turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
FOLLOWS = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
# Empty turns that complete a conversation which ends in each state.
CLOSING = {NOTHING: (), SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}
COSTS = {"Keep": 0, "Rerole": 1, "Delete": 2, "Insert": 5, "truncated": 5}
EDITS = ["D", "K", "R", "IK", "IR"]
SPACE = " \t\n\x0b\x0c\r"

# For each state: its cost above the cheapest one and its place in the order of audits, or None.
Front = tuple[tuple[int, int] | None, ...]
BEGIN: Front = ((0, 0), None, None, None)


def _choices(state: int, initial: str, delete: bool, truncated: bool) -> Iterator[tuple[int, str, int]]:
    """Cost, edits and next state of everything that can be done with a turn."""
    yield COSTS["Delete"], "D", state
    if delete:
        return
    extra = COSTS["truncated"] if truncated else 0
    gaps = [(state, "", 0)] + [(after, "I", COSTS["Insert"]) for after in FOLLOWS[state].values() if after in ROLE_OF]
    for before, inserted, price in gaps:
        for name, after in FOLLOWS[before].items():
            if name == initial:
                yield price + extra + COSTS["Keep"], inserted + "K", after
            if after in ROLE_OF:
                yield price + extra + COSTS["Rerole"], inserted + "R", after


def advance(front: Front, initial: str, delete: bool, truncated: bool) -> tuple[int, Front, int]:
    """Cost added to every state, the next front, and the back pointers: for each state one byte
    with the state before and the edits, 255 if it cannot be reached."""
    best: list[tuple | None] = [None] * 4
    for state, entry in enumerate(front):
        if entry:
            for cost, edits, after in _choices(state, initial, delete, truncated):
                way = (entry[0] + cost, entry[1], edits, state)
                best[after] = min(best[after] or way, way)
    least = min(way[0] for way in best if way)
    order = sorted(way[1:3] for way in best if way)
    links = sum((way[3] * len(EDITS) + EDITS.index(way[2]) if way else 255) << (8 * s) for s, way in enumerate(best))
    return least, tuple((way[0] - least, order.index(way[1:3])) if way else None for way in best), links


def finish(front: Front) -> tuple[int, int]:
    """Cost and last state of the best way to end a conversation here."""
    ends = [(entry[0] + COSTS["Insert"] * len(CLOSING[s]), entry[1], s) for s, entry in enumerate(front) if entry]
    cost, _, state = min(ends)
    return cost, state


def _flagged(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns dealt by conversation, each with its first fault."""
    rows = turns.select(F.col(f"`{conv_id}`").cast("long").alias("conv_id"), F.col(f"`{turn}`").cast("long").alias("turn"), F.col(f"`{role}`").cast("string").alias("role"), F.col(f"`{text}`").cast("string").alias("text"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    body = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    fault = F.when(body == "", "blank").when(F.col("seen"), "duplicate").when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
    return rows.repartition("conv_id").withColumn("seen", seen).withColumn("fault", fault).drop("seen")


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each turn: ``conv_id``, ``place`` from 0, ``turn``, ``role``, ``text``, its
    ``fault``, its ``edits`` by initials, an empty turn of role ``inserted`` before it, its
    ``repaired_role`` (null: deleted), and on the last turn ``closing``, the roles of empty turns
    after it, and ``cost``, that of the conversation. Rows of a conversation share a partition."""
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    kinds = {"conv_id": pa.int64(), "turn": pa.int64(), "role": pa.string(), "text": pa.string(), "fault": pa.string(), "place": pa.int64(), "links": pa.int64(), "end": pa.int32(), "cost": pa.int64()}

    def forwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step, end = lru_cache(maxsize=1 << 16)(advance), lru_cache(maxsize=1 << 16)(finish)
        current, front, place, spent = object(), BEGIN, 0, 0
        for batch in batches:
            found = []
            for conv, name, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault")), strict=True):
                if conv != current:
                    current, front, place, spent = conv, BEGIN, 0, 0
                cost, front, links = step(front, (name or "")[:1], fault in ("blank", "duplicate"), fault == "truncated")
                spent += cost
                rest, last = end(front)
                found.append((place, links, last, spent + rest))
                place += 1
            new = list(zip(*found, strict=True)) or [[]] * 4
            columns = [batch.column(c) for c in list(kinds)[:5]] + [pa.array(c, k) for c, k in zip(new, list(kinds.values())[5:], strict=True)]
            yield pa.RecordBatch.from_arrays(columns, list(kinds))

    def backwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = object(), NOTHING
        for batch in batches:
            found = []
            for conv, links, last in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "links", "end")), strict=True):
                closing = None
                if conv != current:
                    current, state = conv, last
                    closing = [ROLE_OF[s] for s in CLOSING[last]]
                before, edits = divmod(links >> (8 * state) & 255, len(EDITS))
                edits = EDITS[edits]
                inserted = ROLE_OF[next(s for s in FOLLOWS[before].values() if s in ROLE_OF)] if edits[0] == "I" else None
                found.append((edits, inserted, ROLE_OF.get(state) if edits[-1] == "R" else None, closing))
                state = before
            new = list(zip(*found, strict=True)) or [[]] * 4
            columns = [batch.column(c) for c in ("conv_id", "place", "turn", "role", "text", "fault", "cost")]
            columns += [pa.array(c, k) for c, k in zip(new, [pa.string()] * 3 + [pa.list_(pa.string())], strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "place", "turn", "role", "text", "fault", "cost", "edits", "inserted", "new_role", "closing"])

    plain = "conv_id long, turn long, role string, text string, fault string"
    ahead = _flagged(turns, conv_id, turn, role, text).sortWithinPartitions(*order).select("conv_id", "turn", "role", "text", "fault").mapInArrow(forwards, f"{plain}, place long, links long, end int, cost long")
    back = ahead.sortWithinPartitions("conv_id", F.desc("place")).mapInArrow(backwards, "conv_id long, place long, turn long, role string, text string, fault string, cost long, edits string, inserted string, new_role string, closing array<string>")
    kept = F.when(F.col("edits").endswith("K"), F.col("role")).otherwise(F.col("new_role"))
    cost = F.when(F.col("closing").isNotNull(), F.col("cost"))
    return back.select("conv_id", "place", "turn", "role", "text", "fault", "edits", "inserted", kept.alias("repaired_role"), "closing", cost.alias("cost"))


REPORT = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation: missing turn numbers, faults by kind, neighbours whose roles
    cannot follow each other, the cost and the initials of the edits, and a digest of the
    repaired conversation (``role:text`` lines).

    ``conversations`` lists the ids to report on (``conv_id``); those without turns get zeros.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, faults, numbers, illegal, before, audit, digest, lines = object(), {}, [0, None, None], 0, None, [], None, 0

        def say(role: str, text: str) -> None:
            nonlocal lines
            digest.update(("\n" if lines else "").encode() + f"{role}:{text}".encode("utf-8", "replace"))
            lines += 1

        for batch in batches:
            out = []
            columns = ("conv_id", "turn", "role", "text", "fault", "edits", "inserted", "repaired_role", "closing", "cost")
            for conv, turn, role, text, fault, edits, inserted, repaired, closing, cost in zip(*(batch.column(c).to_pylist() for c in columns), strict=True):
                if conv != current:
                    current, faults, numbers, illegal, before, audit, digest, lines = conv, dict.fromkeys(REPORT[2:5], 0), [0, None, None], 0, None, [], hashlib.sha256(), 0
                if fault:
                    faults[fault] += 1
                if turn is not None and turn != numbers[2]:
                    numbers = [numbers[0] + 1, turn if numbers[1] is None else numbers[1], turn]
                initial = (role or " ")[:1]
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                audit.append(edits)
                if inserted:
                    say(inserted, "")
                if repaired is not None:
                    say(repaired, text)
                if closing is not None:
                    for name in closing:
                        say(name, "")
                    gaps = numbers[2] - numbers[1] + 1 - numbers[0] if numbers[0] else 0
                    out.append((conv, gaps, *faults.values(), illegal, cost, "".join(audit) + "I" * len(closing), digest.hexdigest()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i < 7 else pa.string()) for i, c in enumerate(zip(*out, strict=True))], REPORT)

    schema = ", ".join(f"{c} {'long' if i < 7 else 'string'}" for i, c in enumerate(REPORT))
    found = repair_conversations(turns).sortWithinPartitions("conv_id", "place").mapInArrow(fold, schema)
    ids = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    joined = ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id").withColumnRenamed("id", "conv_id")
    return joined.select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in REPORT[1:7]), F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
