"""Removal of passages that repeat anywhere in the corpus.

A byte goes if it lies in any string of ``length`` bytes that also starts somewhere else, in the same
text or another. Sorting the suffixes of a whole corpus would move every byte many times over, so
they are first narrowed down:

1. Every string of ``length`` bytes has an anchor, the 48 bytes in it with the least hash. Equal
   strings have equal anchors at the same place. Neighbouring strings mostly share one, so a text
   falls into runs of strings, one row for each.
2. Runs whose anchor occurs once are unique. If all runs at an anchor are equal, all repeat.
3. Where runs at an anchor differ, one text of each different run is fetched and the suffixes in
   them are sorted by hashed comparison (``suffixes``); equal neighbours repeat.

The third step deals runs to tasks by anchor, and a task sorts a few megabytes at a time. An anchor
with thousands of different runs is dealt in pieces; strings are then matched between its pieces by
their hashes, one for each different string.

Nulls and texts shorter than ``length`` have nothing to remove. Repeated rows are copies of each
other and lose all their strings. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.llm.storage import discard, stored
from segmint.llm.suffixes import PrefixHashes, equal_classes
from segmint.llm.words import U64, text_slices
from segmint.sources import read_table

ANCHOR_BYTES = 48
_SCANNED_BYTES = 1 << 20
_PLACE_BITS = 21
# Bytes of runs that a task sorts at a time, and different runs that are never dealt apart.
_SORTED_BYTES = 1 << 20
_PIECE_RUNS = 4096
_BROADCAST_ANCHORS = 1_000_000


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text begins and the last ends."""
    whole = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(whole.buffers()[1], dtype=np.int64)[whole.offset : whole.offset + len(whole) + 1]
    data = whole.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, dtype=np.uint8)
    return data, offsets - offsets[0]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings with a common anchor: text number, first string's start in the text, how many
    strings, how far the anchor lies behind that start, hash of the anchor and hash of the run."""
    texts = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    last = offsets[1:] - length
    for first in range(0, max(0, len(data) - length + 1), _SCANNED_BYTES):
        part = data[first : first + _SCANNED_BYTES + length - 1]
        hashed = PrefixHashes(part)
        grams = hashed.hashes(np.arange(len(part) - ANCHOR_BYTES + 1), ANCHOR_BYTES)
        # The place in the low bits finds the anchor again, and makes the first of equal ones the least.
        places = np.arange(len(grams), dtype=U64)
        anchor = (_least((grams >> U64(_PLACE_BITS) << U64(_PLACE_BITS)) | places, length - ANCHOR_BYTES + 1) & U64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        starts = np.arange(len(anchor))
        owner = texts[first : first + len(anchor)]
        inside = np.flatnonzero(starts + first <= last[owner])
        if not len(inside):
            continue
        new = np.concatenate([[True], (np.diff(inside) != 1) | (np.diff(anchor[inside]) != 0)])
        begin = inside[new]
        count = np.diff(np.append(np.flatnonzero(new), len(inside)))
        doc = owner[begin]
        yield doc, begin + first - offsets[doc], count, anchor[begin] - begin, grams[anchor[begin]], hashed.hashes(begin, count + length - 1)


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The texts with two columns that tell rows apart unless they are equal."""
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    return rows.select("doc_id", "text", F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("doc_id", "text").alias("tie"))


def _runs(rows: DataFrame, length: int) -> DataFrame:
    names = ["id", "tie", "start", "strings", "lead", "anchor", "run"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", _SCANNED_BYTES):
            for doc, start, count, lead, anchor, run in anchored_runs(*joined_bytes(batch.column("text")), length):
                owners = [batch.column(c).take(pa.array(doc)) for c in ("id", "tie")]
                numbers = [pa.array(start), pa.array(count.astype(np.int32)), pa.array(lead.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(run.view(np.int64))]
                yield pa.RecordBatch.from_arrays(owners + numbers, names)

    long = rows.where(F.octet_length("text") >= length)
    return stored(long.select("id", "tie", "text").mapInArrow(scan, "id long, tie long, start long, strings int, lead int, anchor long, run long"), "anchored-runs")


def _run_texts(rows: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """One text of each different run: ``anchor``, ``run``, ``strings``, ``lead``, ``often``, ``bytes``."""
    names = ["anchor", "run", "strings", "lead", "often", "bytes"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", _SCANNED_BYTES):
            data, offsets = joined_bytes(batch.column("text"))
            lists = batch.column("wanted")
            wanted = lists.flatten()
            owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            start, strings = wanted.field("start").to_numpy(), wanted.field("strings").to_numpy()
            begin = offsets[owner] + start
            whole = data.tobytes()
            texts = [whole[a:b] for a, b in zip(begin.tolist(), (begin + strings + length - 1).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(wanted.field(c) for c in names[:5]), pa.array(texts, pa.binary())], names)

    holder = [F.first(c).alias(c) for c in ("id", "tie", "start", "strings", "lead")]
    each = runs.groupBy("anchor", "run").agg(F.count(F.lit(1)).alias("often"), *holder)
    wanted = each.groupBy("id", "tie").agg(F.collect_list(F.struct("start", *names[:5])).alias("wanted"))
    found = rows.select("id", "tie", "text").join(wanted.hint("shuffle_hash"), ["id", "tie"]).select("text", "wanted")
    return stored(found.mapInArrow(cut, "anchor long, run long, strings int, lead int, often long, bytes binary"), "run-texts")


def _string_ranges(texts: DataFrame, length: int) -> DataFrame:
    """Which strings of each run repeat: ``anchor``, ``run``, ``first`` and ``n`` strings from there."""
    names = ["anchor", "run", "first", "n", "string", "alone"]

    def ranges(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        anchor, run, strings, lead, often, pieces = (np.array(c, dtype=np.int64) for c in list(zip(*held, strict=True))[:6])
        offsets = np.cumsum([0] + [len(r[6]) for r in held])[:-1]
        hashed = PrefixHashes(np.frombuffer(b"".join(r[6] for r in held), dtype=np.uint8))
        owner = np.repeat(np.arange(len(held)), strings)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
        _, group = np.unique(anchor, return_inverse=True)
        starts = offsets[owner] + place
        # Equal strings lie equally far before their anchor.
        classes = equal_classes(hashed, starts, group[owner] * (length + 1) + lead[owner] - place, length)
        _, one, which, count = np.unique(classes, return_index=True, return_inverse=True, return_counts=True)
        again = (count[which] > 1) | (often[owner] > 1)
        new = again & np.concatenate([[True], ~again[:-1] | (np.diff(owner) != 0)])
        at = np.flatnonzero(new)
        sizes = np.diff(np.append(np.cumsum(again)[at] - 1, again.sum()))
        yield _batch(anchor[owner[at]], run[owner[at]], place[at], sizes, np.zeros(len(at), dtype=np.int64), np.zeros(len(at), dtype=bool))
        edge = one[pieces[owner[one]] > 1]
        yield _batch(anchor[owner[edge]], run[owner[edge]], place[edge], np.ones(len(edge), dtype=np.int64), hashed.hashes(starts[edge], length).view(np.int64), ~again[edge])

    def _batch(*columns: np.ndarray) -> pa.RecordBatch:
        arrays = [pa.array(c) for c in columns]
        arrays[4] = pa.array(columns[4], mask=columns[4] == 0)
        return pa.RecordBatch.from_arrays(arrays, names)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= _SORTED_BYTES and (held[-1][0] != row[0] or row[5] > 1):
                    yield from ranges(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[6])
        if held:
            yield from ranges(held)

    large = texts.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / _PIECE_RUNS).alias("pieces")).where("pieces > 1")
    large = stored(large, "large-anchors")
    few = large.count() <= _BROADCAST_ANCHORS
    dealt = texts.join(F.broadcast(large) if few else large, "anchor", "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
    dealt = dealt.repartition("anchor", F.pmod("run", "pieces")).sortWithinPartitions("anchor").select(*names[:2], "strings", "lead", "often", "pieces", "bytes")
    found = stored(dealt.mapInArrow(sort, "anchor long, run long, first long, n long, string long, alone boolean"), "string-ranges")
    discard(large)
    open_ = found.where("string is not null").withColumn("blocks", F.count(F.lit(1)).over(Window.partitionBy("anchor", "string")))
    return found.where("string is null").select(*names[:4]).unionAll(open_.where("alone and blocks > 1").select(*names[:4]))


def repeated_spans(docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``tie`` (see ``_keyed``), ``begin`` and ``end`` of spans that repeat; spans overlap."""
    rows = _keyed(docs, doc_id, text)
    runs = _runs(rows, length)
    anchors = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("run") != F.max("run")).alias("differ")).where("n > 1").drop("n")
    # Stored first, so that Spark can split a common anchor's rows in the join.
    anchors = stored(anchors, "repeated-anchors")
    again = stored(runs.join(anchors.hint("shuffle_hash"), "anchor"), "repeated-runs")
    discard(runs, anchors)

    def span(first: Column, n: Column) -> list[Column]:
        return ["id", "tie", (F.col("start") + first).alias("begin"), (F.col("start") + first + n + length - 1).alias("end")]

    whole = again.where("not differ").select(*span(F.lit(0), F.col("strings")))
    mixed = again.where("differ")
    texts = _run_texts(rows, mixed, length)
    ranges = _string_ranges(texts, length)
    discard(texts)
    return whole.unionAll(mixed.join(ranges, ["anchor", "run"]).select(*span(F.col("first"), F.col("n"))))


def remove_repeats(docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: ``doc_id``, ``n_bytes``, ``removed``, the spans that went (``begin``,
    ``end`` in bytes), and ``kept``, the remaining bytes."""
    spans = repeated_spans(docs, length, doc_id, text).groupBy("id", "tie").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", _SCANNED_BYTES):
            data, offsets = joined_bytes(batch.column("text"))
            lists = batch.column("spans")
            found = lists.flatten()
            owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            edges = np.zeros(len(data) + 1, dtype=np.int32)
            np.add.at(edges, offsets[owner] + found.field("begin").to_numpy(), 1)
            np.add.at(edges, offsets[owner] + found.field("end").to_numpy(), -1)
            gone = np.cumsum(edges)[:-1] > 0
            # A boundary between texts ends a span.
            cuts = np.zeros(len(data) + 1, dtype=bool)
            cuts[offsets] = True
            begin = np.flatnonzero(gone & (np.concatenate([[True], ~gone[:-1]]) | cuts[:-1]))
            end = np.flatnonzero(gone & (np.concatenate([~gone[1:], [True]]) | cuts[1:])) + 1
            first = np.searchsorted(begin, offsets)
            base = np.repeat(offsets[:-1], np.diff(first))
            merged = pa.StructArray.from_arrays([pa.array(begin - base), pa.array(end - base)], ["begin", "end"])
            left = np.concatenate([[0], np.cumsum(~gone)])[offsets]
            kept = data[~gone].tobytes()
            texts = pa.array([kept[a:b] for a, b in zip(left.tolist(), left[1:].tolist(), strict=False)], pa.binary())
            size = np.diff(offsets)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(size), pa.array(size - np.diff(left)), pa.ListArray.from_arrays(pa.array(first, pa.int32()), merged).cast(kind), texts], ["doc_id", "n_bytes", "removed", "spans", "kept"])

    rows = _keyed(docs, doc_id, text).join(spans.hint("shuffle_hash"), ["id", "tie"], "left").select("doc_id", "text", "spans")
    return rows.mapInArrow(cut, "doc_id long, n_bytes long, removed long, spans array<struct<begin: long, end: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document of the corpus loses when passages of 200 bytes or more may occur once only."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", F.col("removed").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
