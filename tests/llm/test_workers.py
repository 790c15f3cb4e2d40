"""Corpus operators on workers that do not have the library."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import segmint

JOB = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from segmint.llm import packing, token_counts, token_files
from segmint.llm.storage import shared_folder
from segmint.llm.tokenizing import tokenizer_json

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate()
missing = spark.range(1).mapInArrow(lambda b: (x for x in b if not __import__("importlib.util").util.find_spec("segmint")), "id long").count()
docs = spark.createDataFrame([(i, "some words " * i) for i in range(5)], "doc_id long, text string")
path = shared_folder(spark, "ids")
token_files.write_token_files(docs, path, tokenizer_json(), end_id=2)
print(missing, token_files.read_documents(spark, path).count(), packing.pack_corpus(docs).count(), token_counts.section_tokens(docs, tokenizer_json()).count())
"""


def test_workers_without_the_library(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    root = str(Path(segmint.__file__).parents[1])
    done = subprocess.run([sys.executable, "-c", JOB, root, str(tmp_path / "shared")], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300, check=False)
    assert done.stdout.split()[-4:] == ["1", "5", "5", "5"], done.stderr[-2000:]
