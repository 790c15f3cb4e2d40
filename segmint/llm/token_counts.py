"""Token counts of a document's sections.

Encoding each section on its own gives other tokens than the whole text does. Here the whole
document is encoded once; the tokens' spans, running sums of their byte lengths, are joined
with the sections' intervals by binary search, and a token that crosses a boundary goes to one
section by a stated rule. So the counts of a document's sections add up to its own count.

Sections are the document's lines, each with its line break. An empty or null text is one empty
section with no tokens. Repeated rows are counted one by one; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from segmint.llm.tokenizing import shared_encoder, tokenizer_json
from segmint.llm.words import text_slices
from segmint.sources import read_table

RULES = ("majority", "first", "last")


def token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Bytes of text that each id of a byte-level tokenizer stands for: one for each character
    of its entry, except that an added token is kept as plain text."""
    lengths = np.zeros(tokenizer.get_vocab_size(), dtype=np.int64)
    added = {i: len(t.content.encode()) for i, t in tokenizer.get_added_tokens_decoder().items()}
    for token, i in tokenizer.get_vocab().items():
        lengths[i] = added.get(i, len(token))
    return lengths


def allocate(token_ends: np.ndarray, section_ends: np.ndarray, rule: str = "majority") -> np.ndarray:
    """The section of each token, both given by their ends over the same text.

    ``first`` and ``last`` take the section of the token's first or last byte. ``majority``
    takes the section with most of its bytes, the earlier one on a tie.
    """
    begins = np.concatenate(([0], token_ends[:-1]))
    first = np.searchsorted(section_ends, begins, "right")
    if rule == "first":
        return first
    last = np.searchsorted(section_ends, token_ends - 1, "right")
    if rule == "last":
        return last
    best, most = first.copy(), np.minimum(section_ends[first], token_ends) - begins
    for t in np.flatnonzero(last > first):
        for s in range(first[t] + 1, last[t] + 1):
            share = min(section_ends[s], token_ends[t]) - section_ends[s - 1]
            if share > most[t]:
                best[t], most[t] = s, share
    return best


def section_tokens(docs: DataFrame, tokenizer: str, rule: str = "majority", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document and line: its characters, its tokens, and how many of them also cover a
    neighbouring line (``n_shared``)."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(content.value)
        widths = token_bytes(encoder.tokenizer)
        for batch in text_slices(batches, "text"):
            out = [[], [], [], [], []]
            keys, texts = (c.to_pylist() for c in batch.columns)
            for key, value, ids in zip(keys, texts, encoder.encode_all(texts), strict=True):
                lines = [x + "\n" for x in (value or "").split("\n")]
                lines[-1] = lines[-1][:-1]
                section_ends = np.cumsum([len(x.encode()) for x in lines])
                token_ends = np.cumsum(widths[np.frombuffer(ids, dtype="<u4")])
                owner = allocate(token_ends, section_ends, rule) if len(token_ends) else np.empty(0, dtype=np.int64)
                begins = np.concatenate(([0], token_ends))[:-1]
                crossing = np.searchsorted(section_ends, begins, "right") != np.searchsorted(section_ends, token_ends - 1, "right")
                counts = (np.bincount(x, minlength=len(lines)) for x in (owner, owner[crossing]))
                for column, values in zip(out, ([key] * len(lines), range(len(lines)), map(len, lines), *counts), strict=True):
                    column.extend(values)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out], ["doc_id", "section", "n_chars", "n_tokens", "n_shared"])

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, section long, n_chars long, n_tokens long, n_shared long")


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole document."""
    return section_tokens(read_table(spark, data_dir, "documents"), tokenizer_json())
