"""Exact ordinal ranks over all customers, computed without a single-partition window.

``row_number() OVER (ORDER BY feature, key)`` would move every customer into one task. Here
the global order is split into buckets instead:

1. The feature columns are unpivoted into ``(feature id, value, key)`` rows, so the three
   rankings share one sample, one count and one shuffle.
2. A small sample of the full sort key ``(group, value, key)`` is sorted, and equally spaced
   rows become bucket bounds, frozen as literal arrays. Because the key is part of a bound,
   a value held by a third of all customers is still spread over many buckets.
3. Each row finds its bucket by binary search over the literal bounds (``log2(buckets)``
   comparisons, all JVM-side).
4. A tiny aggregate counts rows per bucket; a running sum over those counts is the rank
   offset of each bucket. This table has at most ``buckets + groups`` rows per feature.
5. Rows are range-partitioned by bucket, numbered within their bucket in sort order, and the
   bucket offset is added.
6. A group-by on the key pivots the three ranks back onto one row per customer.

The bounds only balance the work: any set of bounds yields the same, exact ranks, so the
result does not depend on the sample, the partitioning or the row order. Ties in a feature
are split by the key in its own type's order (code points for strings, numbers for numbers).

``approximate_ranks`` stops after step 4 for very large customer bases: a row's rank is
taken as the middle of its bucket, so no row is shuffled for sorting at all.

``rows_at_ranks`` answers the reverse question, which row holds a given rank, for jobs that only need
to know on which side of a few ranks each row lies. It sorts just the rows near those ranks.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_F = "_feature"
_V = "_value"
_BUCKET = "_bucket"
_BOUNDS = "_bounds"


def _shuffle_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _long_form(df: DataFrame, key: str, features: Sequence[str], group_cols: Sequence[str]) -> DataFrame:
    entries = [F.struct(F.lit(i).alias(_F), F.col(f).cast("double").alias(_V)) for i, f in enumerate(features)]
    exploded = df.select(*group_cols, key, F.explode(F.array(*entries)).alias("_e"))
    return exploded.select(*group_cols, key, F.col(f"_e.{_F}").alias(_F), F.col(f"_e.{_V}").alias(_V))


def _sort_fields(df: DataFrame, key: str, group_cols: Sequence[str]) -> list[tuple[str, T.DataType]]:
    fields = [(g, df.schema[g].dataType) for g in group_cols]
    fields.append((_V, T.DoubleType()))
    fields.append((key, df.schema[key].dataType))
    return fields


def _sample_bounds(
    long_df: DataFrame,
    fields: list[tuple[str, T.DataType]],
    n_features: int,
    n_rows: int,
    buckets: int,
    sample_per_bucket: int,
    seed: int,
) -> list[list[tuple]]:
    """Per feature, ``buckets - 1`` (or fewer) sorted bound tuples from a small sample."""
    if n_rows == 0 or buckets <= 1:
        return [[] for _ in range(n_features)]
    fraction = min(1.0, (buckets * sample_per_bucket) / n_rows)
    names = [name for name, _ in fields]
    sample = long_df.sample(withReplacement=False, fraction=fraction, seed=seed) if fraction < 1.0 else long_df
    w = Window.partitionBy(_F).orderBy(*names)
    ranked = sample.select(
        _F,
        *names,
        F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(Window.partitionBy(_F)).alias("_cnt"),
    )
    # Keep the rows at positions round(j * cnt / buckets), j = 1 .. buckets - 1.
    step = F.col("_cnt") / F.lit(float(buckets))
    j = F.floor(F.col("_rn") / step)
    picked = ranked.where(
        (F.col("_rn") < F.col("_cnt"))
        & (F.floor((F.col("_rn") - 1) / step) < j)
        & (j >= 1)
    )
    rows = picked.select(_F, "_rn", *names).collect()
    bounds: list[list[tuple]] = [[] for _ in range(n_features)]
    # The sort happened in Spark; restore its order by position, not by Python comparison.
    for row in sorted(rows, key=lambda r: (r[_F], r["_rn"])):
        bounds[row[_F]].append(tuple(row[name] for name in names))
    return bounds


def _sql_literal(value, dtype: T.DataType) -> str:
    """An exact SQL literal of ``value``: strings travel hex-encoded, doubles as their
    shortest round-trip text, so no quoting or rounding can change a bound."""
    type_name = dtype.simpleString()
    if value is None:
        return f"CAST(NULL AS {type_name})"
    if isinstance(dtype, T.StringType):
        return f"decode(unhex('{value.encode('utf-8').hex()}'), 'UTF-8')"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"CAST('{float(value)!r}' AS {type_name})"
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return f"CAST({int(value)} AS {type_name})"
    return f"CAST('{value}' AS {type_name})"


def _bound_array(bounds: list[tuple], fields: list[tuple[str, T.DataType]]) -> Column:
    """The bounds as one literal array of structs, built from a single SQL expression."""
    element_type = T.StructType([T.StructField(name, dtype) for name, dtype in fields])
    if not bounds:
        return F.array().cast(T.ArrayType(element_type))
    items = []
    for b in bounds:
        parts = [f"'{name}', {_sql_literal(v, dtype)}" for v, (name, dtype) in zip(b, fields)]
        items.append(f"named_struct({', '.join(parts)})")
    return F.expr(f"array({', '.join(items)})")


def _with_bucket(long_df: DataFrame, bounds: list[list[tuple]], fields: list[tuple[str, T.DataType]]) -> DataFrame:
    """Add ``_bucket``: the number of bounds not greater than the row's sort key."""
    longest = max((len(b) for b in bounds), default=0)
    if longest == 0:
        return long_df.withColumn(_BUCKET, F.lit(0))
    arrays = F.when(F.col(_F) == 0, _bound_array(bounds[0], fields))
    for i in range(1, len(bounds)):
        arrays = arrays.when(F.col(_F) == i, _bound_array(bounds[i], fields))
    row_key = F.struct(*[F.col(name).alias(name) for name, _ in fields])
    out = long_df.withColumn(_BOUNDS, arrays).withColumn(_BUCKET, F.lit(0))
    step = 1 << (longest.bit_length())
    while step >= 1:
        probe = F.get(F.col(_BOUNDS), F.col(_BUCKET) + F.lit(step - 1))
        out = out.withColumn(
            _BUCKET, F.when(probe <= row_key, F.col(_BUCKET) + F.lit(step)).otherwise(F.col(_BUCKET))
        )
        step >>= 1
    return out.drop(_BOUNDS)


def _bucket_offsets(bucketed: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per (feature, group, bucket): rows before the bucket in its group, and the group size."""
    counts = bucketed.groupBy(_F, *group_cols, _BUCKET).agg(F.count(F.lit(1)).alias("_c"))
    part = Window.partitionBy(_F, *group_cols)
    ordered = part.orderBy(_BUCKET)
    return counts.select(
        _F,
        *group_cols,
        _BUCKET,
        "_c",
        (F.sum("_c").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_c")).alias("_offset"),
        F.sum("_c").over(part).alias("_n"),
    )


def _prepare(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    group_cols: Sequence[str],
    buckets: int | None,
    sample_per_bucket: int,
    seed: int,
    n_rows: int | None,
) -> tuple[DataFrame, DataFrame, int]:
    buckets = buckets or _shuffle_partitions(df)
    fields = _sort_fields(df, key, group_cols)
    long_df = _long_form(df, key, features, group_cols)
    if n_rows is None:
        n_rows = df.count()
    bounds = _sample_bounds(long_df, fields, len(features), n_rows, buckets, sample_per_bucket, seed)
    bucketed = _with_bucket(long_df, bounds, fields)
    # Tiny (features x (buckets + groups) rows); cached so that counting it for the size
    # check below does not run the count job twice.
    offsets = _bucket_offsets(bucketed, group_cols).cache()
    return bucketed, offsets, buckets


def _small_side(offsets: DataFrame, columns: list[str], max_broadcast_rows: int) -> DataFrame:
    """The bucket table, broadcast when its row count is within the limit."""
    small = offsets.select(*columns)
    if offsets.count() <= max_broadcast_rows:
        return F.broadcast(small)
    return small


def _pivot_back(
    ranked_long: DataFrame,
    df: DataFrame,
    key: str,
    features: Sequence[str],
    group_cols: Sequence[str],
    rank_suffix: str,
    count_col: str | None,
) -> DataFrame:
    aggs = []
    for i, f in enumerate(features):
        aggs.append(F.max(F.when(F.col(_F) == i, F.col(_V))).cast(df.schema[f].dataType).alias(f))
    for i, f in enumerate(features):
        aggs.append(F.max(F.when(F.col(_F) == i, F.col("_rank"))).alias(f + rank_suffix))
    if count_col:
        aggs.append(F.max("_n").alias(count_col))
    return ranked_long.groupBy(*group_cols, key).agg(*aggs)


def rank_features(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    group_cols: Sequence[str] = (),
    *,
    rank_suffix: str = "Rank",
    count_col: str | None = None,
    buckets: int | None = None,
    sample_per_bucket: int = 32,
    seed: int = 7,
    n_rows: int | None = None,
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """One row per (group, key) with each feature and its exact 1-based rank in the group.

    ``key`` must be unique within a group and the features non-null numbers (integers are
    exact below 2**53). Ranks order ascending by feature, then key. ``count_col`` adds the
    group's size. ``df`` is read three times (count, sample, rank); persist it first.
    """
    bucketed, offsets, buckets = _prepare(df, key, features, group_cols, buckets, sample_per_bucket, seed, n_rows)
    n_parts = max(1, buckets)
    within = Window.partitionBy(_F, *group_cols, _BUCKET).orderBy(_V, key)
    numbered = bucketed.repartitionByRange(n_parts, _F, _BUCKET).withColumn("_rn", F.row_number().over(within))
    join_keys = [_F, *group_cols, _BUCKET]
    small = _small_side(offsets, [*join_keys, "_offset", "_n"], max_broadcast_rows)
    ranked = numbered.join(small, join_keys).withColumn("_rank", F.col("_offset") + F.col("_rn"))
    return _pivot_back(ranked, df, key, features, group_cols, rank_suffix, count_col)


def approximate_ranks(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    group_cols: Sequence[str] = (),
    *,
    rank_suffix: str = "Rank",
    count_col: str | None = None,
    buckets: int | None = None,
    sample_per_bucket: int = 32,
    seed: int = 7,
    n_rows: int | None = None,
    max_broadcast_rows: int = 1_000_000,
) -> tuple[DataFrame, DataFrame]:
    """Ranks taken as the middle of each row's bucket; no sort and no row shuffle for it.

    Returns the ranked rows and the bucket table (``_feature``, groups, ``_bucket``, ``_c``,
    ``_offset``, ``_n``) so callers can bound the error: a row's exact rank lies in
    ``[_offset + 1, _offset + _c]``.
    """
    bucketed, offsets, _ = _prepare(df, key, features, group_cols, buckets, sample_per_bucket, seed, n_rows)
    join_keys = [_F, *group_cols, _BUCKET]
    small = _small_side(offsets, [*join_keys, "_offset", "_c", "_n"], max_broadcast_rows)
    mid = F.col("_offset") + F.floor((F.col("_c") + F.lit(1)) / F.lit(2)).cast("long")
    ranked = bucketed.join(small, join_keys).withColumn("_rank", mid)
    return _pivot_back(ranked, df, key, features, group_cols, rank_suffix, count_col), offsets


# Rows of a group that are sorted to guess where its wanted ranks lie.
_GUESS_ROWS = 32_768


def with_group_row(df: DataFrame, per_group: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """``df`` with the columns of its group's row in ``per_group`` (one row a group, broadcast)."""
    small = F.broadcast(per_group)
    return df.join(small, list(group_cols)) if group_cols else df.crossJoin(small)


def sort_key(feature: str, key: str) -> Column:
    """What rows are ranked by: the feature, then the key."""
    return F.struct(F.col(feature).cast("double").alias("value"), F.col(key).alias("key"))


def rows_at_ranks(
    df: DataFrame, key: str, features: Sequence[str], ranks: Sequence[Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    """One row per group: its size ``_n`` and, as ``_at<i>_<feature>``, the ``sort_key`` of the row
    whose exact rank in the feature is ``ranks[i]``, an expression of ``_n`` from 1 to ``_n``.

    A sorted sample of each group gives a lower and an upper limit around each rank. Counting the
    rows up to the lower limit tells which of the few rows between the limits is the one; should a
    rank lie outside its limits, all rows are sorted for it. So the sample decides only how much is
    sorted. ``key`` must be unique within a group. ``df`` is read four times; persist it first.
    """
    marks = [(f, i, f"{i}_{f}") for f in features for i in range(len(ranks))]
    own = {f: sort_key(f, key) for f in features}
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))

    drawn = with_group_row(df, sizes, group_cols)
    drawn = drawn.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < F.lit(float(_GUESS_ROWS << 30)) / F.col("_n"))
    drawn = drawn.groupBy(*group_cols, "_n").agg(*[F.sort_array(F.collect_list(own[f])).alias(f"_drawn_{f}") for f in features])
    limits = []
    for f, i, m in marks:
        rows = F.size(f"_drawn_{f}")
        place, spare = ranks[i] / F.col("_n") * rows, F.sqrt(rows) * 2.5 + 2
        limits.append(F.get(F.col(f"_drawn_{f}"), F.floor(place - spare).cast("int")).alias(f"_low{m}"))
        limits.append(F.get(F.col(f"_drawn_{f}"), F.ceil(place + spare).cast("int")).alias(f"_high{m}"))
    # A group of which no row was drawn has no limits.
    drawn = drawn.select(*group_cols, *limits)
    guesses = (sizes.join(drawn, list(group_cols), "left") if group_cols else sizes.join(drawn, how="left")).cache()

    def above(f: str, m: str) -> Column:
        return F.col(f"_low{m}").isNull() | (own[f] > F.col(f"_low{m}"))

    def up_to(f: str, m: str) -> Column:
        return F.col(f"_high{m}").isNull() | (own[f] <= F.col(f"_high{m}"))

    counts = [c for f, _, m in marks for c in (F.count_if(~above(f, m)).alias(f"_below{m}"), F.count_if(up_to(f, m)).alias(f"_until{m}"))]
    counted = with_group_row(df, guesses, group_cols).groupBy(*group_cols).agg(*counts)
    counted = with_group_row(guesses, counted, group_cols)
    columns = []
    for _, i, m in marks:
        found = (ranks[i] > F.col(f"_below{m}")) & (ranks[i] <= F.col(f"_until{m}"))
        columns += [F.when(found, F.col(f"_{side}{m}")).alias(f"_{side}{m}") for side in ("low", "high")]
        columns.append((ranks[i] - F.when(found, F.col(f"_below{m}")).otherwise(0)).alias(f"_place{m}"))
    limited = counted.select(*group_cols, "_n", *columns).cache()

    near = with_group_row(df, limited, group_cols)
    inside = [above(f, m) & up_to(f, m) for f, _, m in marks]
    near = near.where(functools.reduce(Column.__or__, inside))
    entries = [F.when(c, F.struct(F.lit(j).alias("mark"), F.col(f"_place{m}").alias("place"), own[f].alias("row"))) for j, (c, (f, _, m)) in enumerate(zip(inside, marks))]
    near = near.select(*group_cols, F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull()).select(*group_cols, "e.*")
    in_order = Window.partitionBy(*group_cols, "mark").orderBy("row")
    wanted = near.withColumn("_rn", F.row_number().over(in_order)).where(F.col("_rn") == F.col("place"))
    found = wanted.groupBy(*group_cols).agg(*[F.max(F.when(F.col("mark") == j, F.col("row"))).alias(f"_at{m}") for j, (_, _, m) in enumerate(marks)])
    return with_group_row(limited.select(*group_cols, "_n"), found, group_cols).cache()


def default_buckets_for_error(n_rows: int, max_error: float) -> int:
    """Buckets so that an average bucket spans a tenth of the allowed rank error."""
    if n_rows <= 0:
        return 1
    return max(8, int(math.ceil(10.0 / max_error)))
