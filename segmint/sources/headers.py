"""CSV files whose columns are found by their headers, file by file.

Delivered files need not agree on the order of their columns or on extra ones. The first line of
every file is read before any row; files with the same header are then scanned together, each
column taken by its name.
"""

from __future__ import annotations

import csv
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.sources.csv import read_csv
from segmint.sources.tables import MissingColumnsError

_READERS = 16


def file_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by their column names. Names may hold quotes and line breaks.

    Only the file names and one line of each file reach the driver.
    """
    java = spark._jvm
    files = spark.read.text(path).inputFiles()

    def header(name: str) -> tuple[str, ...]:
        place = java.org.apache.hadoop.fs.Path(java.java.net.URI(name))
        source = place.getFileSystem(spark._jsc.hadoopConfiguration()).open(place)
        lines = java.java.io.BufferedReader(java.java.io.InputStreamReader(source, "UTF-8"))
        try:
            text = lines.readLine() or ""
            while text.count('"') % 2 and (more := lines.readLine()) is not None:
                text += "\n" + more
        finally:
            lines.close()
        return tuple(next(csv.reader([text.removeprefix("﻿")]), []))

    groups: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(_READERS) as pool:
        for name, columns in zip(files, pool.map(header, files), strict=True):
            groups.setdefault(columns, []).append(name)
    return groups


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType, required: Collection[str]) -> DataFrame:
    """The columns of ``schema`` from all CSV files under ``path``, wherever each file has them.

    Other columns are left out. A column that a file lacks is null in its rows, unless it is
    ``required``: then nothing is read, and the error names all that are missing, sorted.
    """
    groups = file_headers(spark, path)
    missing = sorted({c for columns in groups for c in required if c not in columns})
    if missing or not groups:
        raise MissingColumnsError(f"Files under {path} have no {missing or sorted(required)}")
    kinds = {f.name: f for f in schema.fields}
    parts = []
    for columns, files in sorted(groups.items()):
        layout = T.StructType([T.StructField(f"c{i}", kinds[c].dataType if c in kinds else T.StringType()) for i, c in enumerate(columns)])
        found = [F.col(f"c{columns.index(f.name)}") if f.name in columns else F.lit(None).cast(f.dataType) for f in schema.fields]
        parts.append(read_csv(spark, files, layout).select(*(c.alias(f.name) for c, f in zip(found, schema.fields, strict=True))))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionAll(part)
    return whole
