"""Data-quality checks: counts, rates, duplicates, schema, completeness, orphans.

Checks that report one row from several tables compute one small aggregate
per table and combine them with :func:`one_row`, a union followed by a global
aggregate, so no join is needed. Per-column and per-rule checks use one pass
with conditional counts and then ``unpivot`` the single result row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lojastar.functions.cleaning import local_timestamp
from lojastar.functions.numeric import TOTAL, pct_half_up

# --- combinators -----------------------------------------------------------


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row frames with disjoint columns into one row.

    Each column is non-null in exactly one input, so ``max`` picks it. The
    plan is a union of tiny aggregates and one global aggregate.
    """
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    columns = [c for f in frames for c in f.columns]
    return merged.agg(*[F.max(c).alias(c) for c in columns])


def labelled_counts(label_col: str, count_col: str, items: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One (label, row count) row per item; an empty table reports 0."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(label).alias(label_col), count_col) for label, df in items]
    return reduce(lambda a, b: a.unionByName(b), parts)


# --- counts, rates and balances ---------------------------------------------


def _split_counts(labelled_sales: DataFrame) -> DataFrame:
    return labelled_sales.agg(
        F.count_if(F.col("validation_error").isNull()).alias("valid_rows"),
        F.count_if(F.col("validation_error").isNotNull()).alias("invalid_rows"),
    )


def validation_totals(bronze_sales: DataFrame, labelled_sales: DataFrame) -> DataFrame:
    bronze = bronze_sales.agg(F.count(F.lit(1)).alias("total_bronze"))
    split = _split_counts(labelled_sales)
    row = one_row(bronze, split)
    return row.select(
        "total_bronze", F.col("valid_rows").alias("total_valid"), F.col("invalid_rows").alias("total_invalid")
    )


def rejection_rate(labelled_sales: DataFrame) -> DataFrame:
    s = _split_counts(labelled_sales)
    tot = F.col("valid_rows") + F.col("invalid_rows")
    return s.select(
        "valid_rows",
        "invalid_rows",
        tot.alias("total_rows"),
        pct_half_up(F.col("invalid_rows"), tot, 2).cast("double").alias("rejection_rate_pct"),
    )


def duplicated_key_count(df: DataFrame, key: str) -> DataFrame:
    """Number of key values (null counted as one) that occur in more than one row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.agg(F.count_if(F.col("_rows") > 1).alias("duplicated_keys"))


def quality_snapshot(bronze_sales: DataFrame, labelled_sales: DataFrame, fact: DataFrame, checked_at) -> DataFrame:
    """The monitoring row of one run.

    ``checked_at`` is an instant (a ``datetime`` or a timestamp Column); pass
    ``F.current_timestamp()`` to stamp the run itself.
    """
    bronze = bronze_sales.agg(F.count(F.lit(1)).alias("bronze_sales"))
    split = _split_counts(labelled_sales)
    gold = fact.agg(F.count(F.lit(1)).alias("gold_sales"))
    dups = duplicated_key_count(fact, "sale_id").select(F.col("duplicated_keys").alias("duplicated_sales"))
    row = one_row(bronze, split, gold, dups)
    stamp = checked_at if isinstance(checked_at, Column) else F.lit(checked_at)
    tot = F.col("valid_rows") + F.col("invalid_rows")
    return row.select(
        stamp.cast("timestamp").alias("checked_at"),
        "bronze_sales",
        F.col("valid_rows").alias("silver_sales"),
        F.col("invalid_rows").alias("quarantine_sales"),
        "gold_sales",
        pct_half_up(F.col("invalid_rows"), tot, 4).cast("double").alias("rejection_rate"),
        "duplicated_sales",
    )


QUALITY_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("checked_at", T.TimestampType()),
        T.StructField("bronze_sales", T.LongType()),
        T.StructField("silver_sales", T.LongType()),
        T.StructField("quarantine_sales", T.LongType()),
        T.StructField("gold_sales", T.LongType()),
        T.StructField("rejection_rate", T.DoubleType()),
        T.StructField("duplicated_sales", T.LongType()),
    ]
)


def quality_alerts(history: DataFrame, max_rate: float) -> DataFrame:
    """Flag snapshots above a rejection limit, with repeated gold keys, or an empty gold."""
    if max_rate is None:
        raise ValueError("max_rate is required")
    return history.select(
        "checked_at",
        "rejection_rate",
        F.coalesce(F.col("rejection_rate") > F.lit(float(max_rate)), F.lit(False)).alias("rate_alert"),
        (F.col("duplicated_sales") > 0).alias("duplicate_alert"),
        (F.col("gold_sales") == 0).alias("empty_gold_alert"),
    )


def quality_history(history: DataFrame) -> DataFrame:
    return history.orderBy(F.col("checked_at").desc())


def reconcile_layers(bronze_sales: DataFrame, labelled_sales: DataFrame, fact: DataFrame) -> DataFrame:
    bronze = bronze_sales.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        # distinct ids with null counted as one value
        (F.countDistinct("sale_id") + F.max(F.col("sale_id").isNull().cast("int"))).alias("_distinct_ids"),
    )
    split = _split_counts(labelled_sales)
    gold = fact.agg(F.count(F.lit(1)).alias("gold_rows"))
    row = one_row(bronze, split, gold)
    dups = F.col("bronze_rows") - F.coalesce(F.col("_distinct_ids"), F.lit(0))
    return row.select(
        "bronze_rows",
        dups.alias("duplicates_removed"),
        F.col("valid_rows").alias("silver_rows"),
        F.col("invalid_rows").alias("quarantine_rows"),
        "gold_rows",
        (F.col("bronze_rows") == dups + F.col("valid_rows") + F.col("invalid_rows")).alias("bronze_balanced"),
        (F.col("gold_rows") == F.col("valid_rows")).alias("gold_matches"),
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values with more than one row and how many rows they have."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)


def quarantine_reason_counts(labelled_sales: DataFrame) -> DataFrame:
    q = labelled_sales.filter(F.col("validation_error").isNotNull())
    g = q.groupBy("validation_error").agg(F.count(F.lit(1)).alias("sales"))
    all_rows = F.sum("sales").over(Window.partitionBy())
    return g.select(
        "validation_error", "sales", pct_half_up(F.col("sales"), all_rows).cast("double").alias("share_pct")
    ).orderBy(F.col("sales").desc(), F.col("validation_error").asc())


def quarantine_by_file(bronze_sales: DataFrame, labelled_sales: DataFrame) -> DataFrame:
    """Per delivery file, how many of its surviving rows went to each side.

    Every file of the feed is listed, also when none of its rows survived.
    """
    files = bronze_sales.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    sides = labelled_sales.groupBy(F.col("source_file").alias("_file")).agg(
        F.count_if(F.col("validation_error").isNull()).alias("valid_rows"),
        F.count_if(F.col("validation_error").isNotNull()).alias("quarantined_rows"),
    )
    joined = files.join(sides, F.col("source_file") == F.col("_file"), "left")
    v = F.coalesce(F.col("valid_rows"), F.lit(0)).cast("bigint")
    q = F.coalesce(F.col("quarantined_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "source_file",
        "landed_at",
        v.alias("valid_rows"),
        q.alias("quarantined_rows"),
        pct_half_up(q, v + q).cast("double").alias("rejection_pct"),
    )


def late_arriving_sales(bronze_sales: DataFrame, utc_offset: str = "-03:00", threshold_hours: float = 48) -> DataFrame:
    """Per delivery file, rows that arrived late or ahead of their sale time.

    The local sale time is read at ``utc_offset`` to give an instant (an ISO
    text with that offset, parsed by Spark); lateness is the landing instant
    minus that instant. The result does not depend on the session time zone.
    """
    local = local_timestamp(F.col("sale_timestamp"))
    iso = F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit(utc_offset))
    sold_at = iso.try_cast("timestamp")
    timed = bronze_sales.select("source_file", "landed_at", sold_at.alias("_sold_at")).filter(
        F.col("_sold_at").isNotNull()
    )
    lateness_us = F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("_sold_at"))
    threshold_us = int(round(threshold_hours * 3600 * 1_000_000))
    with_lateness = timed.select("source_file", lateness_us.alias("_late_us"))
    return with_lateness.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("timed_rows"),
        F.count_if(F.col("_late_us") > threshold_us).alias("late_rows"),
        F.count_if(F.col("_late_us") < 0).alias("future_rows"),
        (F.max("_late_us") / F.lit(3_600_000_000.0)).alias("max_lateness_hours"),
    )


def bronze_feed_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows per (feed, delivery file) over all feeds."""
    parts = [
        df.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("feed"), "source_file", "landed_at", "rows"
        )
        for name, df in feeds.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def schema_check(spark, actual: dict[str, T.StructType], expected: dict[str, T.StructType]) -> DataFrame:
    """Compare column names and types of each table with an expected schema.

    Only schemas (metadata) are compared; the result has one row per
    (table, column) in the union of expected and actual columns.
    """
    rows = []
    for feed in expected:
        exp = {f.name: f.dataType.simpleString() for f in expected[feed].fields}
        act = {f.name: f.dataType.simpleString() for f in actual.get(feed, T.StructType([])).fields}
        names = list(exp) + [n for n in act if n not in exp]
        for name in names:
            e, a = exp.get(name), act.get(name)
            if e is None:
                status = "extra"
            elif a is None:
                status = "missing"
            elif e == a:
                status = "ok"
            else:
                status = "mistyped"
            rows.append((feed, name, e, a, status))
    schema = "feed string, column_name string, expected_type string, actual_type string, status string"
    return spark.createDataFrame(rows, schema)


def column_completeness(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls and percent filled for every column of every feed.

    One aggregate per feed counts the nulls of all its columns in a single
    scan; ``unpivot`` turns that row into one row per column.
    """
    parts = []
    for name, df in feeds.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = agg.unpivot("_rows", cols, "column_name", "nulls")
        parts.append(
            long.select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("_rows").alias("rows"),
                F.col("nulls").cast("bigint").alias("nulls"),
                pct_half_up(F.col("_rows") - F.col("nulls"), F.col("_rows")).cast("double").alias("filled_pct"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def orphan_counts(sales: DataFrame, parents: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Per foreign key, child rows whose non-null key matches no parent key.

    ``parents`` holds (child column, parent table name, parent frame). The
    parent keys are made distinct first, and the anti join is planned by
    Spark (broadcast for small parents, sort-merge otherwise).
    """
    parts = []
    for column, parent_name, parent in parents:
        keys = parent.select(F.col(column).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()
        orphans = sales.select(column).filter(F.col(column).isNotNull()).join(
            keys, F.col(column) == F.col("_parent_key"), "left_anti"
        )
        parts.append(
            orphans.agg(F.count(F.lit(1)).alias("orphans")).select(
                F.lit(column).alias("child_column"), F.lit(parent_name).alias("parent_table"), "orphans"
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def _violates(fails):
    return F.count_if(F.coalesce(fails, F.lit(False)))


def rule_violations(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Violations of each business rule, counted independently, as landed.

    A rule is violated when its compared values are all present and the
    comparison fails; NaN always violates.
    """
    cost, price = F.col("cost"), F.col("price")
    p = products.agg(_violates(F.isnan(price) | F.isnan(cost) | (price <= cost)).alias("price_above_cost"))
    q, u, d = F.col("quantity"), F.col("unit_price"), F.col("discount")
    s = sales.agg(
        _violates(q <= 0).alias("positive_quantity"),
        _violates(F.isnan(u) | (u <= 0)).alias("positive_unit_price"),
        _violates(F.isnan(d) | (d < 0)).alias("non_negative_discount"),
    )
    row = one_row(p, s)
    rules = ["price_above_cost", "positive_quantity", "positive_unit_price", "non_negative_discount"]
    return row.unpivot([], rules, "rule", "violations")


def fact_freshness(fact: DataFrame, as_of, max_age_hours: float) -> DataFrame:
    """Latest sale time of the fact, its age at ``as_of`` and a stale flag."""
    latest = fact.agg(F.max("sale_timestamp").alias("latest_sale"))
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    age = F.timestamp_diff("SECOND", F.col("latest_sale"), as_of_col)
    return latest.select(
        "latest_sale",
        age.cast("bigint").alias("age_seconds"),
        F.coalesce(age > F.lit(int(max_age_hours * 3600)), F.lit(True)).alias("stale"),
    )


def trace_sale(bronze_sales: DataFrame, labelled_sales: DataFrame, fact: DataFrame, sale_id: int) -> DataFrame:
    """Every row carrying one sale id in bronze, silver, quarantine and gold."""
    key = F.col("sale_id") == F.lit(sale_id)
    common = ["sale_id", "customer_id", "product_id", "store_id", "quantity"]
    bronze = bronze_sales.filter(key).select(
        F.lit("bronze").alias("layer"),
        *common,
        F.col("unit_price").cast("double").alias("unit_price"),
        F.col("discount").cast("double").alias("discount"),
        "payment_method",
        "source_file",
        F.lit(None).cast("string").alias("validation_error"),
        F.lit(None).cast("decimal(18,2)").alias("net_amount"),
    )
    silver = labelled_sales.filter(key).select(
        F.when(F.col("validation_error").isNull(), F.lit("silver")).otherwise(F.lit("quarantine")).alias("layer"),
        *common,
        F.col("unit_price").cast("double").alias("unit_price"),
        F.col("discount").cast("double").alias("discount"),
        "payment_method",
        F.lit(None).cast("string").alias("source_file"),
        "validation_error",
        F.lit(None).cast("decimal(18,2)").alias("net_amount"),
    )
    gold = fact.filter(key).select(
        F.lit("gold").alias("layer"),
        *common,
        F.col("unit_price").cast("double").alias("unit_price"),
        F.col("discount").cast("double").alias("discount"),
        "payment_method",
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("string").alias("validation_error"),
        F.col("net_amount"),
    )
    return bronze.unionByName(silver).unionByName(gold)


def monthly_rejection_trend(labelled_sales: DataFrame) -> DataFrame:
    """Surviving sales per local sale month and the share quarantined.

    Sales without a readable time fall in the null month.
    """
    month = F.trunc(F.to_date("sale_timestamp"), "month")
    g = labelled_sales.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("survivors"),
        F.count_if(F.col("validation_error").isNotNull()).alias("quarantined"),
    )
    return g.select(
        "month", "survivors", "quarantined", pct_half_up(F.col("quarantined"), F.col("survivors")).cast("double").alias("rejection_pct")
    )


def key_range(df: DataFrame, key: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= key <= hi``, ordered by key; null keys never match.

    On a Parquet table the bounds are pushed into the scan.
    """
    return df.filter(F.col(key).between(lo, hi)).orderBy(key)


def key_lookup(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose key equals one value."""
    return df.filter(F.col(key) == F.lit(value))


# the money column of each gold table that has one
REVENUE_COLUMNS = {
    "fact_sales": "net_amount",
    "sales_daily": "revenue",
    "product_performance": "revenue",
    "store_performance": "revenue",
    "customer_360": "total_spent",
}


def gold_census(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and revenue of gold tables, by name; dimensions have no revenue."""
    counts = []
    for name, rows in tables.items():
        money = REVENUE_COLUMNS.get(name)
        revenue = F.lit(None) if money is None else F.coalesce(F.sum(money), F.lit(0))
        figures = rows.agg(F.count(F.lit(1)).alias("row_count"), revenue.cast(TOTAL).alias("revenue"))
        counts.append(figures.select(F.lit(f"gold_{name}").alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)
