"""Daily segments from a fit that is stored once.

``store_fit`` keeps what scoring needs: each feature's mean and deviation, the cluster centres and
their segment names, one row for each cluster. ``segment_changes`` then tells who changes segment on
which day, without fitting anything and without a row for every customer and day.

Between two orders only a customer's Recency moves, by one each midnight. The difference of the
squared distances to two centres is linear in Recency, so two centres swap places at one point
that follows from the customer's other features. Only the days at such points, and the days after
an order, can change a segment; the nearest centre is worked out for those alone.
"""

from __future__ import annotations

import datetime as dt
import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.operators import features
from segmint.operators.kmeans import SweepSettings
from segmint.operators.scaling import SCALED
from segmint.plans import scoring as scoring_jobs
from segmint.plans import segmentation
from segmint.sources.paths import output_path

FIT_DATE = dt.datetime(2025, 9, 1)
LAST_DATE = dt.datetime(2026, 1, 1)


@dataclass(frozen=True)
class StoredFit:
    """A fitted segmentation: (mean, deviation) of each feature, centres of z-scores, segments."""

    scaler: list[tuple[float, float]]
    centres: list[tuple[float, ...]]
    segments: list[str]

    def scaled(self, values: list[Column]) -> list[Column]:
        return [(v - mean) / sd if sd else F.lit(0.0) for v, (mean, sd) in zip(values, self.scaler, strict=True)]

    def segment(self, recency: Column, frequency: Column, monetary: Column) -> Column:
        """Segment of the nearest centre, the first of equally near ones."""
        z = self.scaled([recency, frequency, monetary])
        ways = [F.struct(sum((a - c) * (a - c) for a, c in zip(z, centre, strict=True)).alias("d"), F.lit(i).alias("id")) for i, centre in enumerate(self.centres)]
        return F.get(F.array(*map(F.lit, self.segments)), F.array_min(F.array(*ways))["id"])

    def turning_points(self, frequency: Column, monetary: Column) -> Column:
        """Every Recency at which two centres of different segments are equally near."""
        (mean, sd), z = self.scaler[0], self.scaled([F.lit(0.0), frequency, monetary])
        rest = [sum((a - c) * (a - c) for a, c in zip(z[1:], centre[1:], strict=True)) for centre in self.centres]
        points = []
        for i, j in itertools.combinations(range(len(self.centres)), 2):
            a, b = self.centres[i][0], self.centres[j][0]
            if sd and a != b and self.segments[i] != self.segments[j]:
                points.append(((rest[i] - rest[j] + a * a - b * b) / (2 * (a - b))) * sd + mean)
        return F.array(*points) if points else F.array().cast("array<double>")


def store_fit(clean: DataFrame, as_of: dt.datetime, path: str, settings: SweepSettings = SweepSettings()) -> None:
    """Segment the customers as of ``as_of`` by their earlier purchases and store the fit."""
    before = clean.where(F.col("OrderDate") < features.as_timestamp(as_of))
    fit = segmentation.segment_customers(scoring_jobs.score_clean(before, as_of).persist(), settings)
    rows = fit.centres.select("Cluster", *SCALED).join(fit.labels.select("Cluster", F.col("SegmentLabel").alias("Segment")), "Cluster")
    rows.crossJoin(fit.stats.drop("Customers")).coalesce(1).write.mode("overwrite").parquet(path)


def load_fit(spark: SparkSession, path: str) -> StoredFit:
    """The fit stored at ``path``: as many rows as clusters."""
    rows = spark.read.parquet(path).orderBy("Cluster").collect()
    scaler = [(rows[0][f"{f}_mean"], rows[0][f"{f}_sd"]) for f in features.FEATURES]
    return StoredFit(scaler, [tuple(r[c] for c in SCALED) for r in rows], [r["Segment"] for r in rows])


def _spans(clean: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """A customer's totals from the midnight after an order (``from_day``, counted from ``first``)
    until those after the next (``to_day``), with the totals before. Earlier orders count as one."""
    start, days = features.as_timestamp(first), (last - first).days
    day = F.greatest(F.lit(0), features.floor_days_between(start, F.col("OrderDate")) + 1)
    own = Window.partitionBy("CustomerID").orderBy("from_day")
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = clean.where(F.col("OrderDate") < features.as_timestamp(last)).groupBy("CustomerID", day.alias("from_day")).agg(
        F.max("OrderDate").alias("latest"),
        F.count(F.lit(1)).alias("n"),
        features.money_sum(F.col("TransactionAmount")).alias("exact"),
        F.sum("TransactionAmount").alias("rough"),
    )
    totals = daily.select(
        "CustomerID",
        "from_day",
        F.lead("from_day", 1, days + 1).over(own).alias("to_day"),
        features.floor_days_between(F.max("latest").over(so_far), start).alias("Recency"),
        F.sum("n").over(so_far).alias("Frequency"),
        features.merged_money(F.col("exact"), F.col("rough"), so_far).alias("Monetary"),
    )
    return totals.withColumn("before", F.lag(F.struct("Recency", "Frequency", "Monetary")).over(own))


def segment_changes(clean: DataFrame, fit: StoredFit, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """One row for each midnight after ``first``, up to ``last``, and customer whose segment differs
    from that of the midnight before (null for a new customer), with the features of that day."""
    now = [F.col(c) for c in ("Frequency", "Monetary")]
    past = [F.col(f"before.{c}") for c in ("Frequency", "Monetary")]
    arrived = F.struct(F.col("from_day").alias("day"), fit.segment(F.col("before.Recency") + F.col("from_day") - 1, *past).alias("old"), fit.segment(F.col("Recency") + F.col("from_day"), *now).alias("new"))
    arrived = F.when(F.col("before").isNull(), F.struct(arrived["day"].alias("day"), F.lit(None).cast("string").alias("old"), arrived["new"].alias("new"))).otherwise(arrived)
    # Rounding may shift a turning point to the day before or after.
    near = F.flatten(F.transform("turns", lambda r: F.transform(F.array(*map(F.lit, (0, 1, 2))), lambda k: F.floor(r) - F.col("Recency") + k)))
    days = F.array_distinct(F.filter(near, lambda d: (d > F.col("from_day")) & (d < F.col("to_day"))))
    drifted = F.transform(days, lambda d: F.struct(d.alias("day"), fit.segment(F.col("Recency") + d - 1, *now).alias("old"), fit.segment(F.col("Recency") + d, *now).alias("new")))
    spans = _spans(clean, first, last).withColumn("turns", fit.turning_points(*now))
    changes = spans.select("CustomerID", *features.FEATURES, F.explode(F.concat(F.array(arrived), drifted)).alias("c"))
    changes = changes.where((F.col("c.day") > 0) & ~F.col("c.old").eqNullSafe(F.col("c.new")))
    as_of = F.dateadd(F.lit(first.date()), F.col("c.day").cast("int")).cast("timestamp_ntz")
    return changes.select(as_of.alias("AsOf"), "CustomerID", F.col("c.old").alias("FromSegment"), F.col("c.new").alias("ToSegment"), (F.col("Recency") + F.col("c.day")).alias("Recency"), "Frequency", "Monetary")


def daily_segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit as of 2025-09-01, store the fit, and write who changes segment on each day of the next
    four months by that fit."""
    clean = scoring_jobs.purchases_clean(spark, data_dir)
    out = output_path(spark, "daily_segment_changes")
    store_fit(clean, FIT_DATE, f"{out}/fit")
    changes = segment_changes(clean, load_fit(spark, f"{out}/fit"), FIT_DATE, LAST_DATE)
    changes.write.mode("overwrite").parquet(f"{out}/changes")
    return spark.read.schema(changes.schema).parquet(f"{out}/changes")
