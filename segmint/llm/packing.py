"""Packing token sequences into fixed windows, online and in bounded space.

Every task keeps ``open_windows`` unfinished windows, whatever the size of its input. A document
is cut into full windows and a rest; the rest goes into the open window that it fills best.
When no window has room for it, the fullest one is topped up with the head of the rest and
emitted, and the remainder is placed again. At the end of the input the leftovers are merged:
fullest first, each window is filled up from the emptiest ones. So every task leaves one short
window at most, and every other sequence is full.

Null texts count as empty (they hold only the end id). Equal documents and repeated ids are
packed one by one. An empty table gives no rows.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.tokenizing import shared_encoder, tokenizer_json
from segmint.llm.words import text_slices
from segmint.sources import read_table

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_TASK_SEQUENCES = 1 << 33

# A piece is (document, start in the document, ids as little-endian 32-bit bytes, document's ids).
Piece = tuple[int | None, int, bytes, int]


class Packer:
    """Packs pieces of one task; ``add`` and ``finish`` yield finished windows."""

    def __init__(self, window: int, open_windows: int):
        self.window, self.most = window, open_windows
        self.order: list[tuple[int, int]] = []  # (free places, window number), emptiest last
        self.pieces: dict[int, list[Piece]] = {}
        self.made = 0

    def add(self, doc: int | None, ids: bytes) -> Iterator[list[Piece]]:
        total = len(ids) // 4
        whole = total - total % self.window
        for start in range(0, whole, self.window):
            yield [(doc, start, ids[4 * start : 4 * (start + self.window)], total)]
        if whole < total:
            yield from self._place((doc, whole, ids[4 * whole :], total))

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        size = len(piece[2]) // 4
        at = bisect_left(self.order, (size, -1))
        if at < len(self.order):
            yield from self._put(at, piece)
        elif len(self.order) < self.most:
            self._open(piece)
        else:
            free = self.order[0][0]
            yield from self._put(0, (*piece[:2], piece[2][: 4 * free], piece[3]))
            yield from self._place((piece[0], piece[1] + free, piece[2][4 * free :], piece[3]))

    def _open(self, piece: Piece) -> None:
        self.made += 1
        self.pieces[self.made] = [piece]
        insort(self.order, (self.window - len(piece[2]) // 4, self.made))

    def _put(self, at: int, piece: Piece) -> Iterator[list[Piece]]:
        free, number = self.order.pop(at)
        self.pieces[number].append(piece)
        free -= len(piece[2]) // 4
        if free:
            insort(self.order, (free, number))
        else:
            yield self.pieces.pop(number)

    def finish(self) -> Iterator[list[Piece]]:
        """Merge the leftovers: the emptiest window's pieces fill up the fullest one."""
        while len(self.order) > 1:
            _, emptiest = self.order.pop()
            for piece in self.pieces.pop(emptiest):
                while piece[2]:
                    if not self.order:
                        self._open(piece)
                        break
                    head = min(self.order[0][0], len(piece[2]) // 4)
                    yield from self._put(0, (*piece[:2], piece[2][: 4 * head], piece[3]))
                    piece = (piece[0], piece[1] + head, piece[2][4 * head :], piece[3])
        yield from self.pieces.values()
        self.order, self.pieces = [], {}


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = 1024, open_windows: int = 64, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each piece of a document: where it starts in the document, its ids, and its
    sequence and place there. Padding follows the last piece of a sequence."""
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    schema = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, rows, sequence = shared_encoder(content.value), Packer(window, open_windows), [], None

        def emit(windows: Iterator[list[Piece]]) -> None:
            nonlocal sequence
            for pieces in windows:
                offset = 0
                for doc, start, ids, total in pieces:
                    rows.append((doc, start, len(ids) // 4, total, sequence, offset, ids))
                    offset += len(ids) // 4
                sequence += 1

        def batch_of() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
            rows.clear()
            return out

        for batch in text_slices(batches, "text"):
            keys, texts, parts = (c.to_pylist() for c in batch.columns)
            for key, ids, part in zip(keys, encoder.encode_all(texts), parts, strict=True):
                sequence = part * _TASK_SEQUENCES if sequence is None else sequence
                emit(packer.add(key, ids + end))
            if rows:
                yield batch_of()
        emit(packer.finish())
        if rows:
            yield batch_of()

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"), F.spark_partition_id().cast("long").alias("part"))
    return rows.mapInArrow(run, PIECE_SCHEMA)


def pack_corpus(docs: DataFrame) -> DataFrame:
    """The documents packed into windows of 1024 ids, each document ended by id 0."""
    return pack_documents(docs, tokenizer_json(), end_id=0)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of every document of the corpus in sequences of at most 1024 ids."""
    pieces = pack_corpus(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
