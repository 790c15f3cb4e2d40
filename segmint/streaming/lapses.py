"""Alerts on customers who have been silent for longer than ever before, raised as purchases land.

The state is one row for each customer: the days they ordered on, each with the time it landed. A
micro-batch adds the days it brings, looks at every customer's time between the last batch and its
own newest landing, and appends the alerts that fell due. Customers without new rows are looked at
too, so an alert comes on the midnight it is due and not with the customer's next order.

A batch stops short of its newest landing time, as the next one may bring more rows of that very
moment. That moment is judged when the run ends. Batch sizes therefore change nothing.

Batch ``b`` writes only to places of its own and reads only what earlier ones wrote. The state
alternates between two folders, so a batch that is retried finds the state before it untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.operators import cleaning
from segmint.streaming.feeds import BATCH, _read_log, _run, _typed, _write_batch

MIN_ORDER_DAYS = 3

_DAY = T.StructType([T.StructField("Day", T.DateType()), T.StructField("Landed", T.TimestampNTZType())])
_STATE = T.StructType(
    [
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Days", T.ArrayType(_DAY)),
        T.StructField("SeenUntil", T.TimestampNTZType()),
        T.StructField("WrittenBy", T.LongType()),
    ]
)
_ALERTS = T.StructType(
    [
        T.StructField("CustomerID", T.StringType()),
        T.StructField("LastOrderDay", T.DateType()),
        T.StructField("AlertAt", T.TimestampNTZType()),
        T.StructField("OrderDays", T.LongType()),
        T.StructField("LongestGap", T.IntegerType()),
    ]
)


def _first_alerts(days: Column, since: Column, until: Column) -> Column:
    """The alerts of one customer from ``since`` until before ``until``, one for each last day.

    What is known changes only when a day lands. Between two such moments a customer becomes overdue
    at most once: on a midnight that follows from the last day and the longest gap.
    """
    landings = F.transform(F.filter(days, lambda d: (d["Landed"] > since) & (d["Landed"] < until)), lambda d: d["Landed"])
    moments = F.array_sort(F.array_distinct(F.concat(F.array(since), landings)))

    def known_at(moment: Column, place: Column) -> Column:
        known = F.transform(F.filter(days, lambda d: d["Landed"] <= moment), lambda d: d["Day"])
        return F.struct(moment.alias("at"), F.coalesce(F.get(moments, place + 1), until).alias("next"), known.alias("days"))

    def measured(m: Column) -> Column:
        gaps = F.zip_with(F.slice(m["days"], 2, F.size(m["days"])), m["days"], lambda later, day: F.datediff(later, day))
        return F.struct(m["at"].alias("at"), m["next"].alias("next"), F.array_max(m["days"]).alias("last"), F.size(m["days"]).alias("n"), F.array_max(gaps).alias("gap"))

    def alert(m: Column) -> Column:
        due = F.date_add(m["last"], m["gap"] + 1).cast("timestamp_ntz")
        return F.struct(
            m["last"].alias("LastOrderDay"),
            F.when(due < m["next"], F.greatest(due, m["at"])).alias("AlertAt"),
            m["n"].cast("long").alias("OrderDays"),
            m["gap"].alias("LongestGap"),
        )

    enough = F.filter(F.transform(moments, known_at), lambda m: F.size(m["days"]) >= MIN_ORDER_DAYS)
    return F.filter(F.transform(F.transform(enough, measured), alert), lambda a: a["AlertAt"].isNotNull())


def _new_alerts(state: DataFrame, since: Column, until: Column, earlier: DataFrame) -> DataFrame:
    """Alerts of all customers in a stretch of time, without those raised before it."""
    found = state.select("CustomerID", F.explode(_first_alerts(F.col("Days"), since, until)).alias("a")).select("CustomerID", "a.*")
    # A late row can make a customer overdue once more with the same last day; the first one counts.
    first = found.groupBy("CustomerID", "LastOrderDay").agg(F.min_by(F.struct("AlertAt", "OrderDays", "LongestGap"), "AlertAt").alias("a"))
    return first.select("CustomerID", "LastOrderDay", "a.*").join(earlier, ["CustomerID", "LastOrderDay"], "left_anti").select(_ALERTS.names)


def _with_new_days(state: DataFrame, clean: DataFrame, since: Column) -> DataFrame:
    """The state with the order days of ``clean`` that it lacks. A row that the feed delivers after
    later ones counts from the moment up to which customers have been judged."""
    landed = F.greatest(F.min("ingested_at"), since)
    daily = clean.groupBy("CustomerID", F.to_date("OrderDate").alias("Day")).agg(landed.alias("Landed"))
    new = daily.groupBy("CustomerID").agg(F.collect_list(F.struct("Day", "Landed")).alias("New"))
    old = F.coalesce(F.col("Days"), F.array().cast(T.ArrayType(_DAY)))
    seen = F.transform(old, lambda d: d["Day"])
    added = F.filter(F.coalesce(F.col("New"), F.array().cast(T.ArrayType(_DAY))), lambda d: ~F.array_contains(seen, d["Day"]))
    return state.select("CustomerID", "Days").join(new, "CustomerID", "full").select("CustomerID", F.array_sort(F.concat(old, added)).alias("Days"))


def _alerts_before(spark: SparkSession, output: str, batch: int, closing: bool) -> DataFrame:
    """Alerts of earlier batches and run ends; for a run's end also those of its last batch."""
    logged = T.StructType([*_ALERTS.fields, T.StructField(BATCH, T.LongType())])
    raised, closed = (_read_log(spark, f"{output}/{part}", logged) for part in ("alerts", "closings"))
    raised = raised.where(F.col(BATCH) < batch + int(closing))
    return raised.unionByName(closed.where(F.col(BATCH) < batch)).select("CustomerID", "LastOrderDay")


def _moment(spark: SparkSession, value) -> Column:
    return F.lit(None if value is None else value.isoformat(sep=" ")).cast("timestamp_ntz")


def stream_lapse_alerts(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Read all landed files and append the alerts that fell due up to the newest row."""
    spark = stream.sparkSession

    def per_batch(df: DataFrame, batch: int) -> None:
        own = df.sparkSession
        state = _read_log(own, f"{output}/state/slot={(batch - 1) % 2}", _STATE) if batch else own.createDataFrame([], _STATE)
        before = state.select("SeenUntil").first()
        span = df.agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("newest")).first()
        if span["newest"] is None:
            since, until = (before["SeenUntil"],) * 2 if before else (None, None)
        else:
            since = before["SeenUntil"] if before else span["first"]
            until = max(since, span["newest"])
        start, end = _moment(own, since), _moment(own, until)
        merged = _with_new_days(state, cleaning.clean_transactions(_typed(df)), start)
        slot = f"{output}/state/slot={batch % 2}"
        merged.select("*", end.alias("SeenUntil"), F.lit(batch).cast("long").alias("WrittenBy")).write.mode("overwrite").parquet(slot)
        alerts = _new_alerts(own.read.schema(_STATE).parquet(slot), start, end, _alerts_before(own, output, batch, False))
        _write_batch(alerts, f"{output}/alerts", batch)

    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch).trigger(availableNow=True).start()
    _run(query, True)
    _judge_newest_moment(spark, output)


def _judge_newest_moment(spark: SparkSession, output: str) -> None:
    """Raise the alerts of the newest landing time itself. Done again, it gives the same ones."""
    slots = [_read_log(spark, f"{output}/state/slot={i}", _STATE) for i in range(2)]
    last = [row for row in (s.select("WrittenBy", "SeenUntil").first() for s in slots) if row]
    if last:
        batch, moment = max(last)
        now = _moment(spark, moment)
        alerts = _new_alerts(slots[batch % 2], now, now + F.expr("interval 1 microsecond"), _alerts_before(spark, output, batch, True))
        _write_batch(alerts, f"{output}/closings", batch)


def raised_alerts(spark: SparkSession, output: str) -> DataFrame:
    """All alerts so far, each once."""
    logged = T.StructType([*_ALERTS.fields, T.StructField(BATCH, T.LongType())])
    raised, closed = (_read_log(spark, f"{output}/{part}", logged) for part in ("alerts", "closings"))
    return raised.unionByName(closed).drop(BATCH)
