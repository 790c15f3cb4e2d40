"""Quality rules with host verdicts.

Each document is measured once over its whole text. A host (the document's source) collects
how many of its documents break a soft rule; that rate is shrunk towards the rate of all hosts
with an empirical beta prior, so a host with three documents is not condemned by one of them.
Every limit on a document moves with its host's rate: from the loose one, which drops junk on any
host, down to the strict one of the soft rules for a host where everything fails. A document that
breaks no soft rule is always kept.

Null texts count as empty (and fail the length rule). Documents without a source form one host.
An empty table gives an empty result; repeated rows are judged and returned one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.llm.storage import stored
from segmint.llm.words import _SPACE, Words, chain, text_slices
from segmint.sources import read_table

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals"]
_BROADCAST_HOSTS = 100_000


def _flags(characters: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(characters)] = True
    return out


_SYMBOLS = _flags(b"#*$%&|<>")
_CAPITALS = _flags(bytes(range(65, 91)))
_LETTERS = _CAPITALS | _flags(bytes(range(97, 123)))
_ASCII = re.compile(r"[\x00-\x7f]+")


def _repeat_words(words: Words) -> np.ndarray:
    """Per text, words that lie in a 3-word window found at least twice in that text."""
    windows, at, owner = words.ngrams(3)
    _, which, count = np.unique(chain([windows, owner.astype(np.uint64)]), return_inverse=True, return_counts=True)
    again = at[count[which] > 1]
    covered = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    covered[np.concatenate([again, again + 1, again + 2]).astype(np.int64)] = 1
    running = np.concatenate(([0], np.cumsum(covered)))
    return running[words.first[1:]] - running[words.first[:-1]]


def measure_texts(texts: list[str | None]) -> dict[str, np.ndarray]:
    """The rule measures of each text."""
    words = Words(texts)
    b = words.buffer
    lines = [[x for x in (t or "").split("\n") if x.strip(" \t\r\v\f")] for t in texts]
    others = ["" if not t or t.isascii() else _ASCII.sub("", t) for t in texts]
    return {
        "n_words": words.counts(),
        "word_chars": words.sum_bytes(~_SPACE[b] & ((b & 0xC0) != 0x80)),
        "n_symbols": words.sum_bytes(_SYMBOLS[b]),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], dtype=np.int64),
        "n_repeat_words": _repeat_words(words),
        "n_lines": np.array([len(x) for x in lines], dtype=np.int64),
        "n_letters": words.sum_bytes(_LETTERS[b]) + np.array([sum(map(str.isalpha, x)) for x in others], dtype=np.int64),
        "n_capitals": words.sum_bytes(_CAPITALS[b]) + np.array([sum(map(str.isupper, x)) for x in others], dtype=np.int64),
    }


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as a struct column ``doc`` with one column for each rule measure."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(f"`{text}`").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = measure_texts(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *(pa.array(found[m], pa.int64()) for m in MEASURES)], ["doc", *MEASURES])

    schema = T.StructType([packed.schema["doc"], *(T.StructField(m, T.LongType()) for m in MEASURES)])
    return packed.mapInArrow(run, schema)


def hard_failure() -> Column:
    """Under 50 words, or more than half of them in repeated 3-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def faulty(strictness: Column) -> Column:
    """Markup, tables, shouting, repetition or odd words, by limits that ``strictness`` (0 to 1)
    tightens: symbols from 1/2 to 1/10 of the words, repeated lines from 1/2 to 1/5, repeated words
    from 1/2 to 3/10, and words of under 0 to 2 or over any number down to 15 characters."""
    words = F.col("n_words")
    return (
        (F.col("n_symbols") >= (0.5 - 0.4 * strictness) * words)
        | (2 * F.col("n_capitals") > F.col("n_letters"))
        | (F.col("n_dup_lines") > (0.5 - 0.3 * strictness) * F.col("n_lines"))
        | (F.col("n_repeat_words") > (0.5 - 0.2 * strictness) * words)
        | (F.col("word_chars") < 2 * strictness * words)
        | (strictness * F.col("word_chars") > 15 * words)
    )


def soft_failure() -> Column:
    """Any sign of a fault, which counts against the host."""
    return hard_failure() | faulty(F.lit(1.0))


def host_rates(measured: DataFrame, source: str = "source") -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by an empirical beta prior.

    The prior's mean is the overall rate; its weight follows from how much more the rates of
    hosts differ than chance alone would make them (method of moments).
    """
    hosts = stored(measured.groupBy(F.col(f"doc.`{source}`").alias("host")).agg(F.count(F.lit(1)).alias("docs"), F.sum(soft_failure().cast("long")).alias("failed")), "host-rates")
    total = hosts.agg(F.sum("docs").alias("n"), F.sum("failed").alias("f"), F.count(F.lit(1)).alias("k"), F.sum(F.col("docs").cast("double") ** 2).alias("n2")).first()
    if not total["n"]:
        return hosts.withColumn("rate", F.lit(0.0))
    mean = total["f"] / total["n"]
    spread = hosts.agg(F.sum(F.col("docs") * (F.col("failed") / F.col("docs") - mean) ** 2).alias("s")).first()["s"]
    free = total["n"] - total["n2"] / total["n"]
    chance = mean * (1 - mean)
    between = max(0.0, (spread - (total["k"] - 1) * chance) / free) if free > 0 else 0.0
    weight = min(max(chance / between - 1, 1.0), 1e6) if between > 0 else 1e6
    return hosts.withColumn("rate", (F.col("failed") + mean * weight) / (F.col("docs") + weight))


def judged(docs: DataFrame, text: str = "text", source: str = "source") -> DataFrame:
    """Columns ``doc``, the measures, ``base_failed``, ``host_rate`` and ``kept``.

    The few columns of the host table are broadcast while there are at most 100,000 hosts;
    beyond that the tables are joined by shuffle, where Spark splits the rows of a large host.
    """
    measured = with_measures(docs, text)
    hosts = stored(host_rates(measured, source).select("host", F.col("rate").alias("host_rate")), "host-verdicts")
    if hosts.count() <= _BROADCAST_HOSTS:
        hosts = F.broadcast(hosts)
    joined = measured.join(hosts, F.col(f"doc.`{source}`").eqNullSafe(F.col("host")), "left").drop("host")
    drop = hard_failure() | faulty(F.col("host_rate"))
    return joined.withColumn("base_failed", hard_failure()).withColumn("kept", ~F.coalesce(drop, F.lit(True)))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judged(docs).where("kept").select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and verdict of every document of the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return judged(docs).select("doc.doc_id", *MEASURES[:5], "base_failed", "kept", "host_rate")
