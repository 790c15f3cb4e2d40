"""Streaming jobs over a data folder's purchase feed, run until every landed file is read.

Each job keeps its sink and the sink's progress together under the session's output root, in
a folder named after the feed's location: a rerun on the same feed resumes from its saved
progress (reading nothing twice, losing nothing), and a different feed or output root never
shares progress with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.plans.intake import CLEAN_SCHEMA
from segmint.sources.paths import output_path
from segmint.sources.tables import PURCHASE_FEED_MAPPING, check_required_columns, read_table, table_path
from segmint.streaming import feeds, lapses

FILES_PER_BATCH = 1000
# Part of each job's folder: progress kept by another layout of the state cannot be resumed.
STATE_VERSION = 2


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's files as a stream, whether it is one file or a folder of parts. A missing feed
    or column fails here, before any progress is kept."""
    feed = read_table(spark, data_dir, "purchases")
    check_required_columns(feed, PURCHASE_FEED_MAPPING)
    folder, name = table_path(data_dir, "purchases").rsplit("/", 1)
    # A stream reads folders only; a single file is picked out of its own.
    if all(f.endswith(f"/{name}") for f in feed.inputFiles()):
        return feeds.read_feed(spark, folder, name, FILES_PER_BATCH)
    return feeds.read_feed(spark, f"{folder}/{name}", max_files_per_trigger=FILES_PER_BATCH)


def _feed_tag(spark: SparkSession, data_dir: str) -> str:
    row = spark.range(1).select(F.xxhash64(F.lit(data_dir.rstrip("/"))).alias("h")).first()
    return f"feed-{row['h'] & 0xFFFFFFFFFFFF:012x}"


def _locations(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    out = output_path(spark, "streams", f"{job}-{STATE_VERSION}", _feed_tag(spark, data_dir))
    return out, f"{out}/_progress"


def customer_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer totals kept current while the feed is read as a stream."""
    out, progress = _locations(spark, data_dir, "customer_totals")
    stream = _feed(spark, data_dir)
    feeds.stream_customer_totals(stream, f"{out}/log", progress)
    return feeds.current_totals(spark, f"{out}/log")


def quality_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's quality counts kept current while the feed is read as a stream."""
    out, progress = _locations(spark, data_dir, "quality_counts")
    stream = _feed(spark, data_dir)
    feeds.stream_quality_counts(stream, f"{out}/log", progress)
    return feeds.current_quality_counts(spark, f"{out}/log")


def clean_transactions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows appended while the feed is read as a stream (rejects go to quarantine)."""
    out, progress = _locations(spark, data_dir, "clean_transactions")
    stream = _feed(spark, data_dir)
    feeds.stream_clean_transactions(stream, f"{out}/clean", f"{out}/quarantine", progress)
    return feeds.read_appended(spark, f"{out}/clean", CLEAN_SCHEMA)


def lapse_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers silent for longer than ever before, reported once for each last order day while the
    feed is read as a stream."""
    out, progress = _locations(spark, data_dir, "lapse_alerts")
    lapses.stream_lapse_alerts(_feed(spark, data_dir), out, progress)
    return lapses.raised_alerts(spark, out)
