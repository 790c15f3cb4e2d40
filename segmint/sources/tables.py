"""Reading the raw purchase feed and mapping it onto the three required fields.

A purchase table needs a customer key, an order time and an amount. Sources name them
differently, so a column mapping turns e.g. ``customer_id`` / ``order_date`` / ``amount`` into
``CustomerID`` / ``OrderDate`` / ``TransactionAmount``. Values are not touched here: text
stays text, nulls stay null. Other columns pass through in their original order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUIRED_FIELDS = ("CustomerID", "OrderDate", "TransactionAmount")

# Column names of the shop's purchase export.
PURCHASE_FEED_MAPPING = {
    "CustomerID": "customer_id",
    "OrderDate": "order_date",
    "TransactionAmount": "amount",
}

# The purchase export as stored, every column typed; CSV copies are read with all text.
PURCHASE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("storefront", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)


class MissingColumnsError(ValueError):
    """Raised when a mapped source column is absent; lists the columns sorted."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, e.g. ``read_table(spark, d, "purchases")``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_purchase_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV copy of the purchase export: columns named by the header, every value text."""
    return spark.read.options(header=True, inferSchema=False, quote='"', escape='"').csv(path)


def conform_feed_types(df: DataFrame, schema: T.StructType = PURCHASE_FEED_SCHEMA) -> DataFrame:
    """Give known feed columns that arrived as text (e.g. from CSV) their stored types.

    Only columns outside the three required fields are converted, with ``try_cast``; the key,
    date and amount stay text for the strict parsers. Columns already typed are untouched.
    """
    required_sources = set(PURCHASE_FEED_MAPPING.values())
    wanted = {f.name: f.dataType for f in schema.fields if f.name not in required_sources}
    cols = []
    for field in df.schema.fields:
        target = wanted.get(field.name)
        if target is not None and isinstance(field.dataType, T.StringType) and not isinstance(target, T.StringType):
            cols.append(F.col(field.name).try_cast(target).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(cols)


def check_required_columns(df: DataFrame, mapping: Mapping[str, str]) -> None:
    """Fail before any job runs when a mapped source column is absent."""
    present = set(df.columns)
    missing = sorted(src for src in mapping.values() if src not in present)
    if missing:
        raise MissingColumnsError(f"The source has no {missing}; it has {sorted(present)}")


def scan_transactions(df: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Rename the mapped source columns to the required field names, values unchanged.

    With no mapping the frame must already carry the required names. Columns keep their
    positions, so the mapped fields appear where their sources were.
    """
    mapping = dict(mapping) if mapping is not None else {f: f for f in REQUIRED_FIELDS}
    if set(mapping) != set(REQUIRED_FIELDS):
        raise ValueError(f"mapping must name exactly {list(REQUIRED_FIELDS)}")
    check_required_columns(df, mapping)
    source_to_field = {src: field for field, src in mapping.items()}
    return df.select([F.col(c).alias(source_to_field.get(c, c)) for c in df.columns])


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread an input read as fewer splits than there are cores before heavy per-row work.

    A feed stored as a few large row groups scans in a few tasks; when the rows are then
    parsed more than once (as in a range-partitioned sort, which samples and then shuffles),
    one round-robin shuffle up front lets every core parse. A feed of many files already has
    enough splits and is left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
