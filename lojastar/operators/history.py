"""Change history across deliveries: customer versions and product price changes.

Both reduce the feed to one row per (key, delivery file) with the silver tie
rule, then compare each file's row with the key's previous file using
``lag`` over a window partitioned by key. A key has one row per file that
carried it, so each window partition stays small however large the feed is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lojastar.functions.numeric import pct_half_up
from lojastar.operators.dedup import survivor_order
from lojastar.operators.silver import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, clean_customers, clean_products
from lojastar.streaming.keyed import BLOCK

TRACKED_CUSTOMER_ATTRIBUTES = ("name", "email", "city", "state")


def _one_per_key_and_file(clean: DataFrame, key: str, value_columns) -> DataFrame:
    w = Window.partitionBy(key, "source_file").orderBy(*survivor_order(value_columns))
    return clean.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick")


def _versions(candidates: DataFrame, *kept: str) -> DataFrame:
    """Version rows from per-file rows: a row starts a version when its tracked
    attributes differ from the previous row of the same customer, or it is the
    first. A ``_stored`` version comes before a repeat of its own file."""
    attrs = F.struct(*TRACKED_CUSTOMER_ATTRIBUTES)
    by_time = Window.partitionBy("customer_id").orderBy("landed_at", "source_file", F.col("_stored").desc())
    prev = F.lag(attrs).over(by_time)
    starts = candidates.withColumn("_prev", prev).withColumn("_first", F.row_number().over(by_time) == 1).filter(
        F.col("_first") | ~attrs.eqNullSafe(F.col("_prev"))
    )
    valid_to = F.lead("landed_at").over(by_time)
    return starts.select(
        *CUSTOMER_COLUMNS,
        F.col("landed_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        *kept,
    ).withColumn("is_current", F.col("valid_to").isNull())


def _per_file_customers(customer_rows: DataFrame) -> DataFrame:
    clean = clean_customers(customer_rows).filter(F.col("customer_id").isNotNull())
    return _one_per_key_and_file(clean, "customer_id", CUSTOMER_COLUMNS[1:]).withColumn("_stored", F.lit(False))


def customer_versions(customer_feed: DataFrame) -> DataFrame:
    """Type 2 history of customer attributes, one row per version.

    A version starts at a customer's first file and at every later file whose
    (name, email, city, state) differ from the previous file's, nulls equal.
    """
    return _versions(_per_file_customers(customer_feed))


def merge_customer_delivery(history, delivery: DataFrame) -> DataFrame:
    """Merge one delivery of customer rows into a stored type 2 history.

    ``history`` is a :class:`~lojastar.streaming.keyed.KeyedTable` keyed by
    ``customer_id``; it also keeps the ``source_file`` that started a version.
    The delivery's files are lined up with the stored versions of the key blocks
    that they touch, in landing order, and a version is closed where a change starts a new
    one. Customers without new rows keep their versions, and a repeated
    delivery changes nothing. Returns the rows of the rewritten blocks.
    """
    per_file = _per_file_customers(delivery)
    ids = delivery.select(F.col("customer_id").cast("bigint").alias("customer_id")).where("customer_id IS NOT NULL")
    blocks = ids.select(history.block_of(F.col("customer_id")).alias(BLOCK)).distinct()
    candidates, stored = per_file, history.stored_in(blocks)
    if stored is not None:
        versions = stored.select(
            *CUSTOMER_COLUMNS, F.col("valid_from").alias("landed_at"), "source_file", F.lit(True).alias("_stored")
        )
        candidates = versions.unionByName(per_file.select(*versions.columns))
    return history.replace_blocks(_versions(candidates, "source_file"), blocks)


def product_price_changes(product_feed: DataFrame) -> DataFrame:
    """Every change of a product's list price from one delivery file to the next."""
    clean = clean_products(product_feed).filter(F.col("product_id").isNotNull())
    per_file = _one_per_key_and_file(clean, "product_id", PRODUCT_COLUMNS[1:])
    by_time = Window.partitionBy("product_id").orderBy("landed_at", "source_file")
    with_prev = per_file.select(
        "product_id",
        "landed_at",
        "price",
        F.lag("price").over(by_time).alias("old_price"),
        F.row_number().over(by_time).alias("_nth"),
    )
    changed = with_prev.filter((F.col("_nth") > 1) & ~F.col("price").eqNullSafe(F.col("old_price")))
    return changed.select(
        "product_id",
        F.col("landed_at").alias("changed_at"),
        "old_price",
        F.col("price").alias("new_price"),
        pct_half_up(F.col("price") - F.col("old_price"), F.col("old_price")).alias("change_pct"),
    )
