"""Bronze tables with inferred column types, for CSV feeds without a declared schema.

Delivered text is kept as it came in ``bronze.<feed>_text``. Each value of it fits some of
:data:`TYPES`; what all values of a column fit is a bitwise AND, so Spark combines partial results
across tasks, and a stored result takes in later files without a second look at earlier ones.
The column has the first type that is left. ``bronze.<feed>`` holds the values in these
types. New files are appended to it; only when a type widens is it written anew, from the
text, so that no value loses its spelling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lojastar.functions.cleaning import local_timestamp
from lojastar.sources.lake import Lakehouse
from lojastar.streaming.ingest import AUDIT, BATCH_COLUMN, FeedStream, ingest_feeds, read_bronze

# from narrow to wide
TYPES = ("bigint", "double", "date", "timestamp_ntz", "string")
INTEGER = r"^[+-]?\d+\z"
NUMBER = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)\z"
DAY = r"^\d{4}-\d{2}-\d{2}\z"
AUDIT_TYPES = dict(zip(AUDIT, (T.StringType(), T.TimestampType()), strict=True))


def read_as(text: Column, kind: str) -> Column:
    """The value of a text as one of :data:`TYPES`; null if it is empty or does not fit."""
    text = F.nullif(text, F.lit(""))
    if kind == "timestamp_ntz":
        return F.coalesce(local_timestamp(text), F.when(text.rlike(DAY), text.try_cast(kind)))
    pattern = {"bigint": INTEGER, "double": NUMBER, "date": DAY}.get(kind)
    return text if pattern is None else F.when(text.rlike(pattern), text.try_cast(kind))


def fitting_types(rows: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """For each text column the types that all its non-empty values fit, as bits in the order of :data:`TYPES`."""
    everything = (1 << len(TYPES)) - 1

    def fits(column: str) -> Column:
        text = F.col(f"`{column}`")
        bits = [F.when(read_as(text, kind).isNotNull(), 1 << k).otherwise(0) for k, kind in enumerate(TYPES)]
        return F.bit_and(F.when(text != "", sum(bits[1:], bits[0])))

    found = rows.agg(*(F.coalesce(fits(c), F.lit(everything)) for c in columns)).first()
    return dict(zip(columns, found, strict=True))


def narrowest(fits: int) -> str:
    return next(kind for k, kind in enumerate(TYPES) if fits >> k & 1)


def typed_stream(feed: str, landing_dir: str, lake: Lakehouse, state_dir: str) -> FeedStream:
    """The ingest of a feed's delivered text."""
    return FeedStream(feed, landing_dir, lake.path("bronze", f"{feed}_text"), state_dir, types=AUDIT_TYPES)


def column_types(lake: Lakehouse, feed: str) -> DataFrame:
    """``(column_name, fits, data_type)`` as of the last run."""
    return lake.read("bronze", f"{feed}_types")


def ingest_typed(spark: SparkSession, streams: Sequence[FeedStream], lake: Lakehouse) -> dict[str, DataFrame]:
    """Ingest new files of each feed of :func:`typed_stream`; return the typed table of each feed that has rows.

    The tables are also registered as ``bronze_<feed>``. A run repeated after a crash adds no row twice: it goes on behind the last
    batch that the typed table holds.
    """
    ingest_feeds(spark, streams)
    tables = {}
    for stream in streams:
        text = read_bronze(spark, stream, keep_batch=True)
        if BATCH_COLUMN not in text.columns:
            continue  # nothing has landed yet
        refresh_typed_table(lake, stream.feed, text)
        lake.register("bronze", stream.feed)
        tables[stream.feed] = lake.read("bronze", stream.feed, merge_schema=True).drop(BATCH_COLUMN)
    return tables


def refresh_typed_table(lake: Lakehouse, feed: str, text: DataFrame) -> None:
    """Bring ``bronze.<feed>`` up to date with all delivered ``text``, numbered by batch."""
    columns = [c for c in text.columns if c not in (*AUDIT, BATCH_COLUMN)]
    stored, done = None, -1
    if lake.exists("bronze", feed):
        stored = lake.read("bronze", feed, merge_schema=True)
        done = stored.agg(F.max(BATCH_COLUMN)).first()[0]
    new = text.where(F.col(BATCH_COLUMN) > done)
    fits = fitting_types(new, columns)
    if lake.exists("bronze", f"{feed}_types"):
        for row in column_types(lake, feed).collect():
            fits[row.column_name] &= row.fits
    types = {c: narrowest(fits[c]) for c in columns}
    schema = "column_name string, fits int, data_type string"
    lake.overwrite(lake.spark.createDataFrame([(c, fits[c], types[c]) for c in columns], schema), "bronze", f"{feed}_types")

    same = stored is not None and all(stored.schema[c].dataType.simpleString() == types[c] for c in columns if c in stored.columns)
    typed = (new if same else text).select(*(read_as(F.col(f"`{c}`"), types[c]).alias(c) for c in columns), *AUDIT, BATCH_COLUMN)
    if same:
        lake.append(typed, "bronze", feed, new_columns=True)
    else:
        lake.overwrite(typed, "bronze", feed)


def column_figures(text: DataFrame, feed: str) -> DataFrame:
    """``(feed, column_name, filled, distinct_values)`` of each delivered text column."""
    columns = [c for c in text.columns if c not in (*AUDIT, BATCH_COLUMN)]
    values = text.select(*(F.col(f"`{c}`") for c in columns)).unpivot([], columns, "column_name", "value").groupBy("column_name", "value").count()
    filled = F.col("value") != ""
    return values.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(filled, F.col("count"))), F.lit(0)).cast("bigint").alias("filled"), F.count_if(filled).alias("distinct_values")
    ).select(F.lit(feed).alias("feed"), "*")
