"""CSV sink and its exact read-back.

Spark writes a directory of part files, replacing earlier output. By default it would print
large doubles as ``1.23456789E7`` and timestamps with a ``T``; the sink therefore prints
money as plain decimals and times as ``YYYY-MM-DD HH:MM:SS[.ffffff]``. Doubles that are not
money are written with Java's shortest round-trip form, so reading back with the same schema
returns identical values. Text is quoted RFC 4180 style and never trimmed; an empty string is
written as ``""`` and a null as nothing, so both survive the round trip.

Sorted exports keep their order in the files: ``orderBy`` range-partitions the rows and each
part file holds one contiguous, sorted range, so reading the part files in name order
returns the rows in order. ``single_file=True`` adds a ``coalesce(1)`` for small outputs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A file whose text may hold line breaks is read by one task as a whole, so large outputs are
# written as several files.
FILE_ROWS = 500_000
_COMMON_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}
_WRITE_OPTIONS = {**_COMMON_OPTIONS, "emptyValue": '""'}
# On reading, Spark would turn a quoted empty field into null as well, so quoted empty
# fields are read as a marker first and mapped back to the empty string.
_EMPTY_MARK = "\u0000"
_READ_OPTIONS = {**_COMMON_OPTIONS, "emptyValue": _EMPTY_MARK, "multiLine": "true", "mode": "FAILFAST"}


def _plain_decimal_text(c: F.Column) -> F.Column:
    """A double as plain decimal text without exponent, e.g. 12345678.9 -> '12345678.9'.

    The cast to a wide decimal goes through Java's shortest representation of the double,
    so no digit is lost or added. Where no decimal type holds a value, its digits are shifted
    as text.
    """
    text = F.coalesce(c.try_cast("decimal(38,18)").cast("string"), F.concat(c.try_cast("decimal(38,0)").cast("string"), F.lit(".")))
    stripped = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", ".0")
    return F.when(stripped.cast("double") == c, stripped).otherwise(_shifted_text(c.cast("string")))


def _shifted_text(text: F.Column) -> F.Column:
    """``1.5E-20`` or ``1.5E40`` written out; other text as it is."""
    sign, first, rest, exponent = (F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i) for i in range(1, 5))
    digits = F.concat(first, F.regexp_replace(rest, "0+$", ""))
    places = exponent.try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -places - 1), digits)
    large = F.concat(sign, F.rpad(digits, places + 1, "0"), F.lit(".0"))
    return F.when(places < 0, small).when(places > 0, large).otherwise(text)


def _timestamp_text(c: F.Column) -> F.Column:
    base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    frac = F.date_format(c, "SSSSSS")
    return F.when(c.isNull(), F.lit(None).cast("string")).when(frac == "000000", base).otherwise(
        F.concat(base, F.lit("."), F.regexp_replace(frac, r"0+$", ""))
    )


def printable(df: DataFrame, money_columns: Iterable[str] = ()) -> DataFrame:
    """Columns turned into the text the CSV should hold; order and names unchanged."""
    money = set(money_columns)
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in money:
            cols.append(_plain_decimal_text(c).alias(field.name))
        elif isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols.append(_timestamp_text(c).alias(field.name))
        else:
            cols.append(c.cast("string").alias(field.name))
    return df.select(cols)


def write_csv(df: DataFrame, path: str, money_columns: Iterable[str] = (), single_file: bool = False) -> str:
    """Write ``df`` as CSV with a header and no index column, replacing earlier output."""
    out = printable(df, money_columns)
    writer = (out.coalesce(1) if single_file else out).write.mode("overwrite").options(**_WRITE_OPTIONS)
    if not single_file:
        writer = writer.option("maxRecordsPerFile", FILE_ROWS)
    writer.csv(path)
    return path


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read CSV files as :func:`write_csv` writes them, their columns named and typed in order."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.options(**_READ_OPTIONS).schema(text_schema).csv(path)
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
        if isinstance(field.dataType, T.StringType):
            cols.append(c.alias(field.name))
        elif isinstance(field.dataType, T.TimestampNTZType):
            cols.append(c.try_cast("timestamp_ntz").alias(field.name))
        else:
            cols.append(c.cast(field.dataType).alias(field.name))
    return raw.select(cols)
