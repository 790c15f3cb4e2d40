"""Benchmark passages inside documents, found through shared character q-grams.

An item of ``m`` characters that occurs with at most ``k`` edits shares at least
``m - q + 1 - k * q`` of its q-grams with the document, all on diagonals (position in the document
less position in the item) that differ by ``k`` at most. So the shared q-grams are counted in
overlapping bands of diagonals; bands that reach the bound are verified by an alignment limited to
the band. The filter loses no occurrence within the edit budget.

Letters are compared without case and any run of white space as one space. Items are indexed in
blocks of at most ``block_chars`` characters, each broadcast for one pass over the documents, so
a benchmark of any size works. Items under ``min_chars`` characters count only as exact copies that
begin and end at word boundaries. Those under three words or 8 characters, or without text, are not
searched for, as they occur by chance. A null text has no passages. Repeated rows each give their
own result; an empty table on either side means no findings.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.llm.words import text_slices
from segmint.sources import read_table

U64 = np.uint64
Q = 8
_BASE = U64(0x9E3779B97F4A7C15)
_BITS = 20
_SPACES = (9, 10, 11, 12, 13, 32, 0xA0)
_BETWEEN = 0x110000  # no character has this code
_ROWS = 64  # rows of an alignment that are compared at once
_LEAST_WORDS = 3
# Thai to Khmer, kana and Han are written without spaces: each character counts as a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+")


def normalised(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Character codes without case and repeated white space, and where each stood."""
    # The dotted capital I is the only letter whose lower-case form would be two characters.
    lower = (text or "").replace("\u0130", "i").lower()
    codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    space = np.isin(codes, _SPACES)
    kept = np.flatnonzero(~(space & np.concatenate(([False], space[:-1])))) if len(codes) else np.empty(0, dtype=np.int64)
    return np.where(space[kept], 32, codes[kept]).astype("<u4"), kept


def _between_words(codes: np.ndarray, at: int) -> bool:
    """Whether no word reaches across a position."""
    around = codes[max(at - 1, 0) : at + 1].tolist()
    return _BETWEEN in around or all(len(w) < 2 for w in _WORD.findall("".join(map(chr, around))))


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    n = max(0, len(codes) - Q + 1)
    out = np.zeros(n, dtype=U64)
    for j in range(Q):
        out = out * _BASE + codes[j : j + n]
    return out


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * _BASE) >> U64(64 - _BITS)).astype(np.int64)


@dataclass
class ItemIndex:
    """The q-grams of some benchmark items, sorted by hash."""

    ids: list
    codes: list[np.ndarray]
    short: np.ndarray
    budgets: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    places: np.ndarray
    present: np.ndarray


def build_index(items: list[tuple], edit_share: float, min_chars: int) -> ItemIndex:
    found = [(i, normalised(text)[0], text) for i, text in items]
    found = [(i, codes) for i, codes, text in found if len(codes) >= Q and (len(codes) >= min_chars or len(_WORD.findall(text)) >= _LEAST_WORDS)]
    lengths = np.array([len(c) for _, c in found], dtype=np.int64)
    short = lengths < min_chars
    budgets = np.where(short, 0, np.minimum((lengths * edit_share).astype(np.int64), (lengths - Q) // Q))
    hashes = [gram_hashes(c) for _, c in found]
    flat = np.concatenate(hashes) if hashes else np.empty(0, dtype=U64)
    order = np.argsort(flat, kind="stable")
    grams, first = np.unique(flat[order], return_index=True)
    present = np.zeros(1 << _BITS, dtype=bool)
    present[_bucket(grams)] = True
    return ItemIndex(
        [i for i, _ in found], [c for _, c in found], short, budgets, lengths - Q + 1 - budgets * Q, grams, np.append(first, len(flat)),
        np.repeat(np.arange(len(found)), [len(h) for h in hashes])[order],
        np.concatenate([np.arange(len(h)) for h in hashes] or [np.empty(0, dtype=np.int64)])[order], present,
    )


def banded_distance(item: np.ndarray, text: np.ndarray, low: int, width: int, most: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a stretch of ``text``, and that stretch's end.

    Only pairs of positions whose diagonal is ``low`` to ``low + width - 1`` are compared. Costs
    never fall from one row to the next, so the search ends once all exceed ``most``; the result
    then exceeds it too.
    """
    steps = np.arange(width)
    far = len(item) + len(text) + 1
    if not len(text):
        return far, 0
    cost = np.where((steps + low >= 0) & (steps + low <= len(text)), 0, far)
    skipped = np.full(width, far)
    for begin in range(0, len(item), _ROWS):
        codes = item[begin : begin + _ROWS, None]
        at = np.arange(begin, begin + len(codes))[:, None] + low + steps
        differs = np.where((at >= 0) & (at < len(text)), text[np.clip(at, 0, len(text) - 1)] != codes, far)
        outside = np.where((at + 1 > len(text)) | (at + 1 < 0), far, 0)
        for i in range(len(codes)):
            np.add(cost[1:], 1, out=skipped[:-1])
            cost = np.minimum(cost + differs[i], skipped)
            cost = np.minimum.accumulate(cost - steps) + steps + outside[i]
            if i % 8 == 7 and cost.min() > most:
                return far, 0
    best = int(np.argmin(cost))
    return int(cost[best]), len(item) + low + best


def _verify(item: np.ndarray, text: np.ndarray, low: int, width: int, budget: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the item in the text, if within the budget."""
    raw, wanted = text.tobytes(), item.tobytes()
    at = raw.find(wanted)
    while at >= 0 and at % 4:
        at = raw.find(wanted, at + 1)
    if at >= 0:
        return 0, at // 4, at // 4 + len(item)
    edits, end = banded_distance(item, text, low, width, budget)
    if edits > budget:
        return None
    _, length = banded_distance(item[::-1], text[:end][::-1], -budget, 2 * budget + 1, budget)
    return edits, end - length, end


def find_passages(texts: list[str | None], index: ItemIndex) -> list[tuple[int, int, int, int, int]]:
    """(text number, item number, start, end, edits) of each benchmark item in each text."""
    parts = [normalised(t) for t in texts]
    gap = np.array([_BETWEEN], dtype="<u4")
    codes = np.concatenate([x for p, _ in parts for x in (p, gap)])
    offsets = np.cumsum([0] + [len(p) + 1 for p, _ in parts])
    hashes = gram_hashes(codes)
    at = np.flatnonzero(index.present[_bucket(hashes)])
    gram = np.minimum(np.searchsorted(index.grams, hashes[at]), max(0, len(index.grams) - 1))
    same = index.grams[gram] == hashes[at] if len(index.grams) else np.zeros(0, dtype=bool)
    at, gram = at[same], gram[same]
    many = index.bounds[gram + 1] - index.bounds[gram]
    posting = np.repeat(index.bounds[gram] - np.concatenate(([0], np.cumsum(many)[:-1])), many) + np.arange(many.sum()) if len(gram) else np.empty(0, dtype=np.int64)
    item = index.items[posting]
    diagonal = np.repeat(at, many) - index.places[posting]
    step = index.budgets[item] + 1
    keys, counts = np.unique((item << 40) + diagonal // step + (1 << 39), return_counts=True)
    # A band starts at a half-band with q-grams of its own or just before one, as edits near an
    # end of the passage can leave the half-band there without any.
    bands, band = np.unique(np.concatenate([keys, keys - 1]), return_inverse=True)
    both = np.bincount(band, np.tile(counts, 2), len(bands))
    best: dict[tuple[int, int, int], tuple] = {}
    for key in bands[both >= index.needed[bands >> 40]].tolist() if len(bands) else []:
        number, half = key >> 40, (key & ((1 << 40) - 1)) - (1 << 39)
        wanted, budget = index.codes[number], int(index.budgets[number])
        low, width = half * (budget + 1), 2 * (budget + 1)
        doc = int(np.searchsorted(offsets, low + len(wanted) // 2 + budget, "right")) - 1
        if not 0 <= doc < len(texts):
            continue
        begin = max(int(offsets[doc]), low - budget)
        end = min(int(offsets[doc + 1]) - 1, low + width + len(wanted) + budget)
        hit = _verify(wanted, codes[begin:end], low - begin, width, budget)
        if hit and not (index.short[number] and not all(_between_words(codes, begin + x) for x in hit[1:])):
            places = parts[doc][1]
            start, stop = (begin - int(offsets[doc]) + x for x in hit[1:])
            spot = (doc, number, int(places[start]))
            if spot not in best or hit[0] < best[spot][4]:
                best[spot] = (*spot, int(places[stop - 1]) + 1, hit[0])
    return sorted(best.values())


def _indexes(benchmark: DataFrame, item_id: str, text: str, edit_share: float, min_chars: int, block_chars: int) -> Iterator[ItemIndex]:
    block, held = [], 0
    for row in benchmark.select(F.col(f"`{item_id}`"), F.col(f"`{text}`").cast("string")).toLocalIterator():
        block.append((row[0], row[1]))
        held += len(row[1] or "")
        if held >= block_chars:
            yield build_index(block, edit_share, min_chars)
            block, held = [], 0
    yield build_index(block, edit_share, min_chars)


def _scan(index: ItemIndex, make: Callable[[pa.RecordBatch, list], pa.RecordBatch]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield make(batch, find_passages(batch.column("text").to_pylist(), index))

    return run


def leaked_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1, min_chars: int = 40, block_chars: int = 5_000_000, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """One row for each benchmark item found in a document: ``doc_id``, ``item_id``, the span
    ``start`` to ``end`` in characters of the text, and the number of ``edits``."""
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    numbers = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "end", "edits")])
    schema = T.StructType([rows.schema["doc_id"], T.StructField("item_id", benchmark.schema[item_id].dataType), *numbers])
    item_type = _arrow_type(benchmark, item_id)

    def search(index: ItemIndex) -> DataFrame:
        def make(batch: pa.RecordBatch, hits: list) -> pa.RecordBatch:
            columns = [pa.array([h[k] for h in hits], pa.int64()) for k in range(5)]
            items = pa.array([index.ids[h[1]] for h in hits], item_type)
            return pa.RecordBatch.from_arrays([batch.column("doc_id").take(columns[0]), items, *columns[2:]], ["doc_id", "item_id", "start", "end", "edits"])

        return rows.mapInArrow(_scan(index, make), schema)

    return reduce(DataFrame.unionAll, map(search, _indexes(benchmark, item_id, text, edit_share, min_chars, block_chars)))


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[dict(df.dtypes)[column]]


def drop_leaking(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1, min_chars: int = 40, block_chars: int = 5_000_000) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    for index in _indexes(benchmark, "item_id", "text", edit_share, min_chars, block_chars):
        packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("text").cast("string").alias("text"))

        def make(batch: pa.RecordBatch, hits: list) -> pa.RecordBatch:
            clean = np.ones(batch.num_rows, dtype=bool)
            clean[[h[0] for h in hits]] = False
            return batch.select(["doc"]).filter(pa.array(clean))

        docs = packed.mapInArrow(_scan(index, make), T.StructType([packed.schema["doc"]])).select("doc.*")
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that occurs in a document of the corpus."""
    return leaked_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
