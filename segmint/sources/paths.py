"""Where jobs write their outputs and keep their progress.

Jobs write to locations under one output root that every executor can reach. The root is
the session setting ``spark.segmint.output.dir`` when present, otherwise a ``segmint`` folder
in the session's warehouse directory (the cluster's shared table storage). Lineage cuts go
to the checkpoint folder the cluster names (``spark.checkpoint.dir``) when there is one.
Nothing here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.segmint.output.dir"


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/segmint"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def materialize(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and re-read through a short plan.

    Iterative jobs run many small queries over the same rows; without this every query would
    re-analyse the full upstream plan. With a checkpoint folder configured the rows are
    checkpointed there; otherwise they are written as a Parquet table under the output root.
    Either way the data sits in shared storage and survives the loss of an executor.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = output_path(spark, "_materialized", f"{name}-{uuid.uuid4().hex}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
