"""The whole corpus pipeline on a few made-up documents."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from segmint.llm.tokenizing import tokenizer_json

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "s", "ta", "vo", "de")]


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(n))


def test_only_clean_single_documents_are_packed(spark, tmp_path):
    item = prose(500, 30)
    rows = [(i, prose(i, 120), "en", "host") for i in range(20)]
    rows += [(30, rows[3][1], "en", "host"), (31, rows[4][1] + " more", "en", "other"), (32, prose(32, 60) + " " + item + " " + prose(33, 60), "en", "host")]
    rows += [(33, "too short", "en", "host"), (34, None, None, None), (35, prose(35, 90) + " write to a.b@c.example now", "en", "host"), rows[5]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "cast(length(text) as long) n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas().sort_values(["doc_id", "start"])
    assert set(pieces["doc_id"]) == {*range(20), 35}
    tokenizer = Tokenizer.from_str(tokenizer_json())
    texts = {i: np.frombuffer(b"".join(map(bytes, p)), "<u4").tolist() for i, p in pieces.groupby("doc_id")["ids"]}
    for i in range(20):
        assert texts[i] == [*tokenizer.encode(rows[i][1], add_special_tokens=False).ids, 0]
    assert tokenizer.decode(texts[35][:-1]).endswith(" write to [email] now")


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
