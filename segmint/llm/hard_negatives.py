"""Hard negatives: vectors of other labels that score almost as high as an anchor's positives.

An anchor's positives are the vectors of its own label with the highest inner products. Its hard
negatives, one list for each positive, are the highest-scoring vectors of other labels whose score
lies between ``margin`` percent of the positive's score and that score.

Vectors are stored in blocks together with the mean and deviation of each of their segments. Over a
segment of ``n`` components, the inner product of two vectors is ``n`` times the product of their
means, give or take ``n`` times the product of their deviations. The sums of these bounds rule out
vectors for all anchors of a block, first over a few long segments, then over more and shorter
ones; the rest are scored exactly. The bar rises while a task reads on: a vector must beat the
worst one on the list so far. Every pair of an anchor block and a vector block is looked at once,
and a list leaves a task with no more entries than asked for.

Components must be whole numbers, with inner products below 2^53, where doubles are exact. A shorter
vector counts as if it ended in zeros. Rows with a null id, label or vector, or with a null, infinite
or undefined component, take no part. Of rows that share an id, the least by label and vector
counts. Equal scores are ordered by id. An empty table, or one without anchors, gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmint.llm.storage import stored

BLOCK_ROWS = 4096
BLOCK_ANCHORS = 512
# Segments of the coarse and the fine bounds.
SEGMENTS = (4, 16)
# Share of a block's rows that may remain for finer bounds to be worth their time.
_WORTH_REFINING = 0.9
# Bounds are worked out in single precision; this share of the norms' product covers the rounding.
_ROUNDING = 1e-5
# Anchor blocks whose lists a task keeps open, about half a megabyte each.
_OPEN_LISTS = 64
_BLOCK_SCHEMA = "ids binary, labels binary, width int, vectors binary, summaries binary, lows binary, highs binary"


def segment_summaries(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that a plain inner product of two summaries
    is the upper bound of the vectors' inner product; with one side's deviations negated it is
    the lower bound. A summary is as long as its vector."""
    edges = np.linspace(0, vectors.shape[1], segments + 1).astype(int)
    parts = [vectors[:, a:b] for a, b in zip(edges, edges[1:], strict=False) if b > a]
    means = [p.mean(axis=1) * np.sqrt(p.shape[1]) for p in parts]
    spreads = [p.std(axis=1) * np.sqrt(p.shape[1]) for p in parts]
    return np.stack(means + spreads, axis=1).astype("<f4") if parts else np.zeros((len(vectors), 0), "<f4")


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows (``id``, ``label``, ``vector``, and ``lows``, ``highs``: score ranges) as matrices."""

    def pack(rows: list[tuple]) -> tuple:
        ids, labels, vectors, lows, highs = zip(*rows, strict=True)
        width = max(map(len, vectors))
        matrix = np.zeros((len(rows), width))
        for i, v in enumerate(vectors):
            matrix[i, : len(v)] = v
        ranges = [np.array(r, dtype="<f8").tobytes() for r in (_padded(lows, np.inf), _padded(highs, -np.inf))]
        summaries = np.concatenate([segment_summaries(matrix, s) for s in SEGMENTS], axis=1)
        short = matrix.astype("<f4")
        matrix = short if (short == matrix).all() else matrix
        return np.array(ids, "<i8").tobytes(), np.array(labels, "<i8").tobytes(), width, matrix.tobytes(), summaries.tobytes(), *ranges

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def block() -> pa.RecordBatch:
            # Ascending ids, so that the first of equal scores is the one to take.
            columns = zip(pack(sorted(held, key=lambda r: r[0])), _BLOCK_SCHEMA.split(", "), strict=True)
            return pa.RecordBatch.from_arrays([pa.array([v], pa.int32() if n == "width int" else pa.binary()) for v, n in columns], [n.split()[0] for n in _BLOCK_SCHEMA.split(", ")])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if len(held) == size or held and held[0][1] != row[1] and len(held) >= size // 4:
                    yield block()
                    held = []
                held.append(row)
        if held:
            yield block()

    return rows.select("id", "label", "vector", "lows", "highs").mapInArrow(run, _BLOCK_SCHEMA)


def _padded(lists: tuple[list[float], ...], fill: float) -> np.ndarray:
    out = np.full((len(lists), max(map(len, lists))), fill)
    for i, values in enumerate(lists):
        out[i, : len(values)] = values
    return out


class Block:
    """A block's matrices."""

    def __init__(self, row: dict, width: int):
        self.ids, self.labels = (np.frombuffer(row[c], "<i8") for c in ("ids", "labels"))
        n = len(self.ids)
        size = len(row["vectors"]) // max(1, n * row["width"])
        own = np.frombuffer(row["vectors"], f"<f{size or 4}").reshape(n, row["width"])
        self.vectors = np.pad(own.astype("<f8"), ((0, 0), (0, width - row["width"])))
        self.lows, self.highs = (np.frombuffer(row[c], "<f8").reshape(n, -1) for c in ("lows", "highs"))
        if width == row["width"]:
            self.summaries = np.split(np.frombuffer(row["summaries"], "<f4").reshape(n, -1), [2 * min(SEGMENTS[0], width)], axis=1)
        else:
            self.summaries = [segment_summaries(self.vectors, s) for s in SEGMENTS]
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))


class TopLists:
    """The best rows so far for each anchor of a block and each of its score ranges."""

    def __init__(self, anchors: Block, same_label: bool, most: int):
        self.anchors, self.same, self.most = anchors, same_label, most
        self.scores = np.full((*anchors.lows.shape, most), -np.inf)
        self.ids = np.full(self.scores.shape, np.iinfo(np.int64).max)

    def add(self, rows: Block) -> None:
        a = self.anchors
        # What a row must reach to enter any list, and what it may not exceed for the widest range.
        bar = np.maximum(a.lows, self.scores[..., -1]).min(axis=1)
        top = a.highs.max(axis=1)
        left = np.flatnonzero(np.isin(rows.labels, a.labels)) if self.same else np.arange(len(rows.ids))
        for mine, theirs in zip(a.summaries, rows.summaries, strict=True):
            if not len(left):
                return
            half = mine.shape[1] // 2
            level, spread = mine[:, :half] @ theirs[left, :half].T, mine[:, half:] @ theirs[left, half:].T
            slack = _ROUNDING * np.outer(a.norms, rows.norms[left])
            possible = (level + spread + slack >= bar[:, None]) & (level - spread - slack <= top[:, None])
            before, left = len(left), left[possible.any(axis=0)]
            if len(left) > _WORTH_REFINING * before:
                break
        scores = a.vectors @ rows.vectors[left].T
        allowed = (a.labels[:, None] == rows.labels[left]) == self.same
        allowed &= a.ids[:, None] != rows.ids[left]
        for r in range(a.lows.shape[1]):
            self._merge(r, np.where(allowed & (scores >= a.lows[:, r : r + 1]) & (scores <= a.highs[:, r : r + 1]), scores, -np.inf), rows.ids[left])

    def _merge(self, r: int, scores: np.ndarray, ids: np.ndarray) -> None:
        each = np.arange(len(scores))
        found, names = [self.scores[:, r]], [self.ids[:, r]]
        for _ in range(min(self.most, scores.shape[1])):
            at = scores.argmax(axis=1)
            best = scores[each, at]
            if not (best >= self.scores[:, r, -1]).any() or np.isneginf(best).all():
                break
            found.append(best[:, None])
            names.append(ids[at][:, None])
            scores[each, at] = -np.inf
        scores, ids = np.concatenate(found, axis=1), np.concatenate(names, axis=1)
        order = np.lexsort((ids, -scores))[:, : self.most]
        self.scores[:, r], self.ids[:, r] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def batch(self) -> pa.RecordBatch:
        at, r, k = np.nonzero(~np.isneginf(self.scores))
        columns = [self.anchors.ids[at], self.anchors.highs[at, r], self.ids[at, r, k], self.scores[at, r, k]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "high", "partner_id", "score"])


def _best_partners(anchors: DataFrame, blocks: DataFrame, same_label: bool, most: int) -> DataFrame:
    """For each anchor and score range (told by its ``high``) the ``most`` best partners."""
    names = ["ids", "labels", "width", "vectors", "summaries", "lows", "highs"]
    pairs = anchors.select(F.struct(*names).alias("a"), F.monotonically_increasing_id().alias("a_id")).crossJoin(blocks.select(F.struct(*names).alias("b")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists: dict[tuple[int, int], TopLists] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                a_id, a, b = (batch.column(c)[i] for c in ("a_id", "a", "b"))
                width = max(a["width"].as_py(), b["width"].as_py())
                key = (a_id.as_py(), width)
                if key not in lists:
                    if len(lists) == _OPEN_LISTS:
                        yield from (x.batch() for x in lists.values())
                        lists.clear()
                    lists[key] = TopLists(Block(a.as_py(), width), same_label, most)
                lists[key].add(Block(b.as_py(), width))
        yield from (x.batch() for x in lists.values())

    found = pairs.mapInArrow(run, "anchor_id long, high double, partner_id long, score double")
    place = F.row_number().over(Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "partner_id"))
    return found.withColumn("place", place).where(F.col("place") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, margin: int = 80, vec_id: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. ``is_anchor`` is a condition on the columns of ``vectors``."""
    whole = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"), F.col(f"`{vector}`").cast("array<double>").alias("vector"), is_anchor.alias("anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & whole)
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    rows = stored(rows, "vectors")
    everything = [F.array(F.lit(v)).alias(n) for n, v in (("lows", float("-inf")), ("highs", float("inf")))]
    blocks = stored(_blocks(rows.select("*", *everything).sortWithinPartitions("label"), BLOCK_ROWS), "vector-blocks")
    anchors = rows.where("anchor").repartitionByRange("label", "id").sortWithinPartitions("label", "id")

    best = stored(_best_partners(_blocks(anchors.select("*", *everything), BLOCK_ANCHORS), blocks, True, positives), "positives")
    best = best.select("anchor_id", F.col("partner_id").alias("positive_id"), F.col("score").alias("positive_score"))
    ranges = best.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_set("positive_score").alias("highs"))
    ranges = ranges.withColumn("lows", F.transform("highs", lambda x: F.ceil(x * margin / 100).cast("double")))
    searching = anchors.join(ranges, F.col("id") == F.col("anchor_id")).sortWithinPartitions("label", "id")
    found = _best_partners(_blocks(searching, BLOCK_ANCHORS), blocks, False, negatives).withColumnRenamed("high", "positive_score")
    found = found.select("anchor_id", "positive_score", F.col("place").alias("rank"), F.col("partner_id").alias("negative_id"), F.col("score").cast("long").alias("negative_score"))
    return best.join(found, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", F.col("positive_score").cast("long").alias("positive_score"), "negative_score")
