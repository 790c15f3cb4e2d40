"""Chat formatting with minimum-cost repair of the speakers' turns.

A chat template accepts an optional system turn, then user and assistant in alternation. A
conversation that breaks this is repaired at the least total cost: a turn may keep its role,
take another one, be merged into the turn before it, or get an empty turn inserted before it.
Costs are in ``COSTS``; no text is ever dropped. Dynamic programming over the four states of the
template finds the cheapest repair.

The cost of a stretch of turns is a 4 x 4 matrix, and stretches combine by the (min, +)
product. So a conversation may span any number of tasks: the turns are sorted over all tasks,
each task reports the matrices of the conversations it shares with its neighbours, the driver
(two matrices a task) fixes the states at the task borders, and each task repairs its part.

Turns are ordered by turn number, then by text hash. A null or unknown role can take any role at
a small cost; a null text is empty; turns without a conversation id form one conversation.
Repeated turns are repaired like others. An empty table gives no rows.

A text cannot open or end a turn: in its own ``<|`` a backslash parts the two characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.storage import shared_folder
from segmint.sources import read_table

# States: nothing said yet, or the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = ["", "system", "user", "assistant"]
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
FINAL = (USER, ASSISTANT)
COSTS = {"relabel": 4, "guess": 1, "merge": 2, "insert": 3}
NEVER = 1 << 40
TURN_END = "<|end|>\n"


def _steps(heard: int) -> list[list[tuple[int, int, bool]]]:
    """For a turn of role ``heard`` (0: unknown): ``steps[before][after]`` is the cheapest
    (cost, role inserted before it or 0, merged)."""
    steps = [[(NEVER, 0, False)] * 4 for _ in range(4)]
    for before in range(4):
        for after in (SYSTEM, USER, ASSISTANT):
            label = 0 if heard == after else COSTS["relabel"] if heard else COSTS["guess"]
            ways = []
            if after in FOLLOWS[before]:
                ways.append((label, 0, False))
            if after == before:
                ways.append((label + COSTS["merge"], 0, True))
            ways += [(label + COSTS["insert"], gap, False) for gap in FOLLOWS[before] if after in FOLLOWS[gap]]
            steps[before][after] = min(ways, default=(NEVER, 0, False))
    return steps


STEPS = [_steps(heard) for heard in range(4)]


def role_state(role: str | None) -> int:
    return ROLES.get((role or "").strip().lower(), 0)


def cost_matrix(heard: list[int]) -> list[list[int]]:
    """Cheapest cost from each state to each other over a stretch of turns."""
    rows = [[0 if a == b else NEVER for b in range(4)] for a in range(4)]
    for h in heard:
        step = STEPS[h]
        rows = [[min(row[k] + step[k][b][0] for k in range(4)) for b in range(4)] for row in rows]
    return rows


def cheapest_path(heard: list[int], begin: int, ends: tuple[int, ...]) -> tuple[int, list[int]]:
    """Cost and the state after each turn, from ``begin`` to one of ``ends``."""
    cost = [0 if s == begin else NEVER for s in range(4)]
    back = []
    for h in heard:
        step = STEPS[h]
        best = [min((cost[k] + step[k][b][0], k) for k in range(4)) for b in range(4)]
        cost, links = [c for c, _ in best], [k for _, k in best]
        back.append(links)
    total, state = min((cost[s], s) for s in ends)
    path = []
    for links in reversed(back):
        path.append(state)
        state = links[state]
    return total, path[::-1]


def _border_states(borders: list[dict]) -> dict[tuple[int, bool], tuple[int, int, int, bool]]:
    """For each (part, is its last conversation): state before, state after, turns before it
    in other parts, and whether the conversation ends there."""
    out, at = {}, 0
    while at < len(borders):
        stop = at + 1
        while stop < len(borders) and borders[stop]["conv_id"] == borders[at]["conv_id"] and borders[stop]["first"]:
            stop += 1
        chain, costs, links = borders[at:stop], [0, NEVER, NEVER, NEVER], []
        for link in chain:
            m = link["matrix"]
            best = [min((costs[k] + m[4 * k + b], k) for k in range(4)) for b in range(4)]
            costs = [c for c, _ in best]
            links.append([k for _, k in best])
        state, before = min((costs[s], s) for s in FINAL)[1], sum(link["turns"] for link in chain)
        for i in range(len(chain) - 1, -1, -1):
            before -= chain[i]["turns"]
            entry = links[i][state]
            out[(chain[i]["part"], chain[i]["last"])] = (entry, state, before, i == len(chain) - 1)
            state = entry
        at = stop
    return out


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, object, bool, bool, list[tuple]]]:
    """(part, conversation, first of the part, last of the part, its rows) in order."""
    held: list[tuple] = []
    first = True
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held and held[0][1] != row[1]:
                yield held[0][0], held[0][1], first, False, held
                held, first = [], False
            held.append(row)
    if held:
        yield held[0][0], held[0][1], first, True, held


def repair_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each turn: its place in the conversation, the repaired ``role``, what was
    ``done`` to it, a role ``inserted`` before it, and its ``rendered`` text. Joining the
    rendered texts of a conversation by ``place`` gives the formatted conversation."""
    spark = turns.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark, "chat"))
    rows = turns.select(F.col(f"`{conv_id}`").cast("long").alias("conv_id"), F.col(f"`{turn}`").cast("long").alias("turn"), F.col(f"`{role}`").cast("string").alias("role"), F.col(f"`{text}`").cast("string").alias("text"))
    order = ["conv_id", "turn", F.xxhash64("role", "text")]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    placed = placed.select(F.spark_partition_id().alias("part"), "conv_id", "turn", "role", "text")

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for part, conv, first, last, run in _runs(batches):
            if first or last:
                matrix = [c for row in cost_matrix([role_state(r[2]) for r in run]) for c in row]
                found.append({"part": part, "conv_id": conv, "first": first, "last": last, "turns": len(run), "matrix": matrix})
        if found:
            yield pa.RecordBatch.from_pylist(found, pa.schema([("part", pa.int32()), ("conv_id", pa.int64()), ("first", pa.bool_()), ("last", pa.bool_()), ("turns", pa.int64()), ("matrix", pa.list_(pa.int64()))]))

    borders = placed.select("part", "conv_id", "role").mapInArrow(summaries, "part int, conv_id long, first boolean, last boolean, turns long, matrix array<long>").collect()
    states = spark.sparkContext.broadcast(_border_states(sorted((r.asDict() for r in borders), key=lambda r: (r["part"], r["last"]))))
    names = ["conv_id", "turn", "place", "role", "done", "inserted", "rendered"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for part, conv, first, last, run in _runs(batches):
            heard = [role_state(r[3]) for r in run]
            begin, end, before, ends_here = states.value[(part, last)] if first or last else (START, None, 0, True)
            _, path = cheapest_path(heard, begin, FINAL if end is None else (end,))
            state = begin
            for i, (row, after, h) in enumerate(zip(run, path, heard, strict=True)):
                _, gap, merged = STEPS[h][state][after]
                done = ("merge" if merged else "keep") if h == after else ("merge and relabel" if merged else "relabel")
                pieces = ["\n" if merged else TURN_END if state != START else ""]
                if gap:
                    pieces.append(f"<|{NAMES[gap]}|>\n{TURN_END}")
                if not merged:
                    pieces.append(f"<|{NAMES[after]}|>\n")
                pieces.append((row[4] or "").replace("<|", "<\\|"))
                if ends_here and i == len(run) - 1:
                    pieces.append(TURN_END)
                out.append((conv, row[2], before + i, NAMES[after], done, NAMES[gap] or None, "".join(pieces)))
                state = after
            if len(out) >= 5000:
                yield _rows(out)
                out = []
        if out:
            yield _rows(out)

    def _rows(out: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 3 + [pa.string()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)

    return placed.mapInArrow(repair, "conv_id long, turn long, place long, role string, done string, inserted string, rendered string")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turn of the stored conversations, repaired and rendered."""
    return repair_turns(read_table(spark, data_dir, "conversations"))
