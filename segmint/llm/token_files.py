"""Token-id files with Elias-Fano document boundaries.

The documents' ids are concatenated in ascending document order and stored in segments of
about a quarter million ids. A segment holds the id array (two bytes an id while the vocabulary
allows it) and the document ends as an Elias-Fano sequence: the low bits of every end packed
side by side, the high bits as a unary bitmap. That takes about ``2 + log2(ids / documents)``
bits a document; ``BoundarySequence.select`` reads one end without unpacking the others.

The files are Parquet with one row a segment, so they can be written to and read from any
storage Spark reaches, and a lost or repeated task leaves no partial file. Files are ordered by
name as their documents are; a file's ids start where those of the files before it end.

Null texts are empty documents, which still get the end id. Rows with the same document id are
all written, ordered by text hash. A null id sorts first. An empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.storage import shared_folder
from segmint.llm.tokenizing import shared_encoder, tokenizer_json
from segmint.llm.words import text_slices
from segmint.sources import read_table

SEGMENT_IDS = 1 << 18
SEGMENT_SCHEMA = "part int, first long, doc_ids array<long>, n_ids long, id_bytes int, ids binary, low_bits int, low binary, high binary"


class BoundarySequence:
    """A non-decreasing sequence of document ends in Elias-Fano form."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes):
        self.n, self.low_bits, self.low = n, low_bits, low
        self.high = np.unpackbits(np.frombuffer(high, dtype=np.uint8), bitorder="little")
        # Position of every 256th set bit: select() scans at most that many from there.
        self.samples = np.flatnonzero(self.high)[::256]

    @staticmethod
    def encode(ends: np.ndarray) -> tuple[int, bytes, bytes]:
        """``(low_bits, low, high)`` of the sorted non-negative ``ends``."""
        ends = np.asarray(ends, dtype=np.int64)
        n = len(ends)
        low_bits = max(0, int(ends[-1] // n).bit_length() - 1) if n else 0
        bits = (ends[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros((int(ends[-1] >> low_bits) + n) if n else 0, dtype=np.uint8)
        high[(ends >> low_bits) + np.arange(n)] = 1
        return low_bits, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes()

    def select(self, i: int) -> int:
        """End of document ``i``, counted from 0."""
        start = int(self.samples[i // 256])
        window, skip = 1024, i % 256
        while (found := np.flatnonzero(self.high[start : start + window])).size <= skip:
            window *= 4
        low = 0
        if self.low_bits:
            first = i * self.low_bits
            chunk = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8], "little")
            low = (chunk >> (first % 8)) & ((1 << self.low_bits) - 1)
        return ((start + int(found[skip]) - i) << self.low_bits) | low

    def all(self) -> np.ndarray:
        """Every end at once."""
        high = np.flatnonzero(self.high) - np.arange(self.n)
        bits = np.unpackbits(np.frombuffer(self.low, dtype=np.uint8), bitorder="little")[: self.n * self.low_bits]
        low = bits.reshape(self.n, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return (high.astype(np.int64) << self.low_bits) | low


def _segment(part: int, first: int, doc_ids: list, pieces: list[bytes]) -> dict:
    """One row of a file; ``first`` counts the part's ids in earlier segments."""
    ids = np.frombuffer(b"".join(pieces), dtype="<u4")
    narrow = not len(ids) or int(ids.max()) < 1 << 16
    low_bits, low, high = BoundarySequence.encode(np.cumsum([len(p) // 4 for p in pieces]))
    return {
        "part": part, "first": first, "doc_ids": doc_ids, "n_ids": len(ids), "id_bytes": 2 if narrow else 4,
        "ids": ids.astype("<u2" if narrow else "<u4").tobytes(), "low_bits": low_bits, "low": low, "high": high,
    }


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode ``docs`` and write the id files of all documents, ordered by ``doc_id``, to ``path``."""
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()
    schema = _arrow_schema()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first, doc_ids, pieces, held, part = shared_encoder(content.value), 0, [], [], 0, 0
        for batch in text_slices(batches, "text"):
            keys, texts, parts = (c.to_pylist() for c in batch.columns)
            for key, ids, part in zip(keys, encoder.encode_all(texts), parts, strict=True):
                doc_ids.append(key)
                pieces.append(ids + end)
                held += len(pieces[-1]) // 4
                if held >= SEGMENT_IDS:
                    yield pa.RecordBatch.from_pylist([_segment(part, first, doc_ids, pieces)], schema)
                    first, doc_ids, pieces, held = first + held, [], [], 0
        if doc_ids:
            yield pa.RecordBatch.from_pylist([_segment(part, first, doc_ids, pieces)], schema)

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ordered = ordered.select("doc_id", "text", F.spark_partition_id().alias("part"))
    ordered.mapInArrow(run, SEGMENT_SCHEMA).write.option("compression", "zstd").parquet(path)


def _arrow_schema() -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split(" ") for x in SEGMENT_SCHEMA.split(", "))])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the id files: ``doc_id``, ``start``, ``n_tokens``, ``ids`` (little-endian
    unsigned 32-bit integers). ``start`` counts the ids of all documents before it.

    Only one number for each file part reaches the driver.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    within = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()
    base, starts = 0, {}
    for row in sorted(within, key=lambda r: r["part"]):
        starts[row["part"]] = base
        base += row["n"]
    shared = spark.sparkContext.broadcast(starts)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids = np.frombuffer(row["ids"], dtype=f"<u{row['id_bytes']}").astype("<u4")
                ends = BoundarySequence(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"]).all()
                begins = np.concatenate(([0], ends[:-1]))
                start = shared.value[row["part"]] + row["first"]
                texts = [ids[a:b].tobytes() for a, b in zip(begins, ends, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(begins + start), pa.array(ends - begins), pa.array(texts, pa.binary())], schema=schema)

    return segments.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def document_token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token-id files and list each document's place in them."""
    path = shared_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_json(), end_id=2)
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
