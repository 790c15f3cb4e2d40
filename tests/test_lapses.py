"""Alerts on silent customers against a walk through every moment, in batches of any size."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from segmint.streaming import feeds, lapses

START = dt.datetime(2025, 3, 1)


def made_up_feed(seed: int) -> list[tuple]:
    """Invented purchases in landing order: late rows, copies, bad amounts, shared landing times."""
    r = random.Random(seed)
    rows = []
    for i in range(260):
        ordered = START + dt.timedelta(hours=r.randrange(24 * 70))
        landed = ordered + dt.timedelta(hours=r.choice([0, 1, 5, 24 * 9, 24 * 25]))
        landed = landed.replace(hour=landed.hour // 12 * 12)
        rows.append((i, r.choice(["a", "b", "c", "d", "e", "f", None]), ordered.strftime("%Y-%m-%d %H:%M:%S"), r.choice(["5.00", "7.25", "-1.00", "9"]), "web", "shop", max(landed, START), "f"))
    rows.append((999, "a", "not a date", "1.00", "web", "shop", START + dt.timedelta(days=130), "f"))
    return sorted([*rows, *rows[:20]], key=lambda row: row[6])


def walked(rows: list[tuple]) -> set[tuple]:
    newest = rows[-1][6]
    clean = [(c, dt.datetime.fromisoformat(o).date(), at) for _, c, o, amount, _, _, at, _ in rows if c and o[0] == "2" and float(amount) > 0]
    moments = {at for *_, at in clean} | {START + dt.timedelta(i) for i in range((newest - START).days + 1)}
    found = {}
    for moment, customer in itertools.product(sorted(moments), "abcdef"):
        days = sorted({d for c, d, at in clean if c == customer and at <= moment})
        if len(days) >= 3:
            gap = max((b - a).days for a, b in itertools.pairwise(days))
            if (moment.date() - days[-1]).days > gap:
                found.setdefault((customer, days[-1]), (moment, len(days), gap))
    return {(*k, *v) for k, v in found.items()}


@pytest.mark.parametrize("seed, files, per_batch, stop", [(1, 1, 1, 1), (1, 9, 1, 4), (2, 40, 7, 40), (3, 12, 5, 7)])
def test_alerts_equal_a_walk_through_time(spark, tmp_path, seed, files, per_batch, stop):
    rows = made_up_feed(seed)
    names = [f.name for f in feeds.PURCHASE_FEED_SCHEMA]
    types = [pa.int64(), *[pa.string()] * 5, pa.timestamp("us"), pa.string()]
    (tmp_path / "feed").mkdir()

    def run():
        stream = feeds.read_feed(spark, str(tmp_path / "feed"), max_files_per_trigger=per_batch)
        lapses.stream_lapse_alerts(stream, str(tmp_path / "out"), str(tmp_path / "progress"))

    bounds = [len(rows) * i // files for i in range(files + 1)]
    for i, (a, b) in enumerate(itertools.pairwise(bounds)):
        if i == stop:
            run()
        table = pa.table([pa.array(c, t) for c, t in zip(zip(*rows[a:b]), types, strict=True)], names=names)
        path = tmp_path / "feed" / f"part-{i:03d}.parquet"
        pq.write_table(table, path)
        # Files land one second apart.
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    run()
    run()
    found = [tuple(r) for r in lapses.raised_alerts(spark, str(tmp_path / "out")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == walked(rows)


def test_an_empty_feed_gives_no_alerts(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    lapses.stream_lapse_alerts(feeds.read_feed(spark, str(tmp_path / "feed")), str(tmp_path / "out"), str(tmp_path / "progress"))
    assert lapses.raised_alerts(spark, str(tmp_path / "out")).count() == 0
