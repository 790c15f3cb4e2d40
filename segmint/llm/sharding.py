"""Balanced shards by vector bin packing.

Documents with equal text form a group that stays together. Groups are packed by three sizes at
once (bytes, tokens and rows, each as a share of what one shard should hold): largest first, each
goes to the shard whose remaining capacity has the highest dot product with it.

Only the groups that take over 1/256 of a shard in some size are placed one by one; there are at
most ``768 * shards`` of them. The others are first gathered by text hash into ``256 * shards``
bundles. So the driver packs a number of items fixed by the shard count, whatever the corpus
holds. A group too large for half a shard is split by document id, since no balance is possible
around it.

A null text has no bytes and groups with the empty ones. Every row is placed, repeated ones too.
An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.llm.storage import stored
from segmint.llm.tokenizing import shared_encoder, tokenizer_json
from segmint.llm.words import text_slices
from segmint.sources import read_table

_FINENESS = 256
_SLOT_RUN = 500_000


def pack_vectors(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each item. ``sizes`` has a row for each item, in shares of a shard's capacity."""
    residual = np.ones((shards, sizes.shape[1]))
    out = np.zeros(len(sizes), dtype=np.int64)
    for i in np.argsort(-sizes.max(axis=1), kind="stable") if len(sizes) else []:
        out[i] = int(np.argmax(residual @ sizes[i]))
        residual[out[i]] -= sizes[i]
    return out


def _with_tokens(rows: DataFrame, tokenizer: str) -> DataFrame:
    """The rows with the number of ``tokens`` in place of their ``text``."""
    content = rows.sparkSession.sparkContext.broadcast(tokenizer)
    names = [c for c in rows.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(content.value)
        for batch in text_slices(batches, "text"):
            tokens = [len(ids) // 4 for ids in encoder.encode_all(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(tokens, pa.int64())], [*names, "tokens"])

    return rows.mapInArrow(run, rows.drop("text").schema.add("tokens", "long"))


def assign_shards(docs: DataFrame, tokenizer: str, shards: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``doc_id``, ``size`` (bytes and one), ``text_crc32``, ``shard`` and ``slot``, the
    document's place in its shard counted from 0."""
    spark = docs.sparkSession
    value = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    rows = docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"),
        (F.octet_length(value) + F.lit(1)).cast("long").alias("size"),
        F.crc32(value.cast("binary")).alias("text_crc32"),
        F.xxhash64(value).alias("key"),
        value.alias("text"),
    )
    rows = stored(_with_tokens(rows, tokenizer), "shard-sizes")
    total = rows.agg(F.sum("size"), F.sum("tokens"), F.count(F.lit(1))).first()
    capacity = [max(float(t or 0), 1.0) / shards for t in total]
    sizes = [F.sum("size").alias("a"), F.sum("tokens").alias("b"), F.count(F.lit(1)).alias("c")]
    share = F.greatest(*(F.col(c) / F.lit(full) for c, full in zip("abc", capacity, strict=True)))
    groups = rows.groupBy("key").agg(*sizes).withColumn("large", share > 1 / _FINENESS)
    bundle = F.pmod("key", F.lit(_FINENESS * shards))
    items = groups.groupBy("large", F.when(F.col("large"), F.col("key")).otherwise(bundle).alias("item")).agg(*(F.sum(c).alias(c) for c in "abc")).collect()

    parts, vectors = [], []
    for item in items:
        vector = np.array([item[c] for c in "abc"]) / capacity
        n = int(np.ceil(8 * vector.max())) if item["large"] and vector.max() > 0.5 else 1
        parts.append(n)
        vectors += [vector / n] * n
    placed = pack_vectors(np.array(vectors).reshape(-1, 3), shards).tolist()
    table, at = [], 0
    for item, n in zip(items, parts, strict=True):
        table.append((item["large"], item["item"], placed[at : at + n]))
        at += n
    schema = "large boolean, item long, shards array<long>"
    large = spark.createDataFrame([t for t in table if t[0]], schema).select(F.col("item").alias("key"), F.col("shards").alias("own"))
    small = spark.createDataFrame([t for t in table if not t[0]], schema).select(F.col("item").alias("bundle"), F.col("shards").alias("shared"))
    choice = F.coalesce("own", "shared")
    rows = rows.withColumn("bundle", bundle).join(F.broadcast(large), "key", "left").join(F.broadcast(small), "bundle", "left")
    rows = rows.withColumn("shard", F.get(choice, F.pmod(F.xxhash64("doc_id"), F.size(choice)).cast("int")).cast("int"))
    return number_slots(rows.select("doc_id", "size", "text_crc32", "shard", "key"), total[2], shards)


def number_slots(rows: DataFrame, n_rows: int, shards: int) -> DataFrame:
    """Number the rows of each shard without bringing a shard into one task: runs of about half
    a million rows are numbered on their own and start where the runs before them end."""
    runs = max(16, -(-n_rows // (_SLOT_RUN * shards)))
    rows = rows.withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "run").count().select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "key"))
    numbered = rows.withColumn("place", place).join(F.broadcast(starts), ["shard", "run"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place") - 1).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus in 16 shards of near equal bytes, equal texts kept together."""
    placed = assign_shards(read_table(spark, data_dir, "documents"), tokenizer_json())
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
