"""The streaming intake equals the batch intake, also across a stop and a resume."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from segmint.operators import cleaning, features
from segmint.plans import intake, scoring
from segmint.sources.tables import PURCHASE_FEED_SCHEMA
from segmint.streaming import feeds, jobs


def _land(feed_dir: str, table: pa.Table, parts: int, start: int = 0) -> None:
    step = max(1, (table.num_rows + parts - 1) // parts)
    for i in range(parts):
        chunk = table.slice(i * step, step)
        pq.write_table(chunk, os.path.join(feed_dir, f"part-{start + i:04d}.parquet"))


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    return df.astype(str).sort_values(list(df.columns)).reset_index(drop=True)


def test_streams_match_batch_after_resume(spark, data_root, scratch):
    source = pq.read_table(os.path.join(data_root, "sf0.001", "purchases.parquet"))
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    half = source.num_rows // 2
    _land(feed_dir, source.slice(0, half), parts=3)
    out = os.path.join(scratch, "stream-out")
    ck = os.path.join(scratch, "stream-ck")

    def run_all():
        stream = feeds.read_feed(spark, feed_dir, "part-*.parquet", max_files_per_trigger=1)
        feeds.stream_customer_totals(stream, f"{out}/totals", f"{ck}/totals")
        stream = feeds.read_feed(spark, feed_dir, "part-*.parquet", max_files_per_trigger=2)
        feeds.stream_quality_counts(stream, f"{out}/quality", f"{ck}/quality")
        stream = feeds.read_feed(spark, feed_dir, "part-*.parquet", max_files_per_trigger=1)
        feeds.stream_clean_transactions(stream, f"{out}/clean", f"{out}/quarantine", f"{ck}/clean")

    run_all()
    # More files land after the first run stopped; the second run resumes from its progress.
    _land(feed_dir, source.slice(half), parts=2, start=10)
    run_all()
    run_all()

    raw = spark.read.schema(PURCHASE_FEED_SCHEMA).parquet(feed_dir)
    typed = intake.typed_purchases(raw)
    clean = cleaning.clean_transactions(typed)

    expect_totals = features.customer_totals(clean).toPandas()
    got_totals = feeds.current_totals(spark, f"{out}/totals").toPandas()
    pd.testing.assert_frame_equal(_sorted(got_totals), _sorted(expect_totals))

    expect_q = cleaning.quality_counts(typed).toPandas()
    got_q = feeds.current_quality_counts(spark, f"{out}/quality").toPandas()
    pd.testing.assert_frame_equal(got_q, expect_q)

    got_clean = feeds.read_appended(spark, f"{out}/clean", clean.schema).toPandas()
    pd.testing.assert_frame_equal(_sorted(got_clean), _sorted(clean.toPandas()))

    rejected = cleaning.rejected_transactions(raw, intake.PURCHASE_FEED_MAPPING, intake.REJECTED_COLUMNS).toPandas()
    got_rejected = feeds.read_appended(spark, f"{out}/quarantine", raw.schema).toPandas()
    pd.testing.assert_frame_equal(_sorted(got_rejected), _sorted(rejected))
    assert len(got_clean) + len(got_rejected) == source.num_rows


def test_nothing_landed_yet_gives_empty_results(spark, scratch):
    assert feeds.current_totals(spark, f"{scratch}/never-written").count() == 0
    assert feeds.current_quality_counts(spark, f"{scratch}/never-written").first()["RowsIn"] == 0


@pytest.mark.parametrize("single", [True, False])
def test_stream_jobs_read_a_file_or_a_folder(spark, data_root, tmp_path, single):
    source = pq.read_table(os.path.join(data_root, "sf0.001", "purchases.parquet"))
    path = tmp_path / "purchases.parquet"
    if single:
        pq.write_table(source, path)
        pq.write_table(source.slice(0, 5), tmp_path / "other.parquet")
    else:
        path.mkdir()
        _land(str(path), source, parts=3)
    data = str(tmp_path)
    clean = scoring.purchases_clean(spark, data)
    pairs = [
        (jobs.customer_totals_stream, features.customer_totals(clean)),
        (jobs.quality_counts_stream, intake.quality_counts(spark, data)),
        (jobs.clean_transactions_stream, clean),
    ]
    for job, expected in pairs:
        pd.testing.assert_frame_equal(_sorted(job(spark, data).toPandas()), _sorted(expected.toPandas()))


def test_cleaning_a_batch_keeps_no_copy_of_it(spark, data_root, tmp_path, monkeypatch):
    source = pq.read_table(os.path.join(data_root, "sf0.001", "purchases.parquet"))
    _land(str(tmp_path), source, parts=1)
    before, during, write = set(spark.sparkContext._jsc.getPersistentRDDs()), set(), feeds._write_batch

    def watched(*args):
        write(*args)
        during.update(spark.sparkContext._jsc.getPersistentRDDs())

    monkeypatch.setattr(feeds, "_write_batch", watched)
    stream = feeds.read_feed(spark, str(tmp_path), "part-*.parquet")
    feeds.stream_clean_transactions(stream, f"{tmp_path}/clean", f"{tmp_path}/quarantine", f"{tmp_path}/progress")
    assert during <= before
    rows = [spark.read.parquet(f"{tmp_path}/{name}").count() for name in ("clean", "quarantine")]
    assert sum(rows) == source.num_rows
