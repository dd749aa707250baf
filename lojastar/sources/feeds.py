"""The four landing feeds and their expected schemas.

A feed is the landing zone's rows as delivered: one row per CSV line, with the
file it came in (``source_file``) and the instant that file landed
(``landed_at``). Feeds are read as Parquet tables from a directory, or as CSV
delivery files by :mod:`lojastar.streaming.ingest`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_NAMES = ("customer_feed", "product_feed", "store_feed", "sale_feed")
# Feeds that some reports compare the sales with; they are not part of the layers.
PLANNING_FEEDS = ("store_target_feed", "product_cost_feed")

_AUDIT = [
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
]

# Expected landing schemas, column by column, as the feeds are delivered.
EXPECTED_SCHEMAS: dict[str, T.StructType] = {
    "customer_feed": T.StructType(
        [
            T.StructField("customer_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("email", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("state", T.StringType()),
            T.StructField("created_at", T.StringType()),
            *_AUDIT,
        ]
    ),
    "product_feed": T.StructType(
        [
            T.StructField("product_id", T.LongType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("brand", T.StringType()),
            T.StructField("cost", T.DoubleType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("created_at", T.StringType()),
            *_AUDIT,
        ]
    ),
    "store_feed": T.StructType(
        [
            T.StructField("store_id", T.LongType()),
            T.StructField("store_name", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("state", T.StringType()),
            T.StructField("region", T.StringType()),
            *_AUDIT,
        ]
    ),
    "sale_feed": T.StructType(
        [
            T.StructField("sale_id", T.LongType()),
            T.StructField("customer_id", T.LongType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("store_id", T.LongType()),
            T.StructField("quantity", T.IntegerType()),
            T.StructField("unit_price", T.DoubleType()),
            T.StructField("discount", T.DoubleType()),
            T.StructField("payment_method", T.StringType()),
            T.StructField("sale_timestamp", T.StringType()),
            *_AUDIT,
        ]
    ),
}

# Key column of each feed.
FEED_KEYS = {
    "customer_feed": "customer_id",
    "product_feed": "product_id",
    "store_feed": "store_id",
    "sale_feed": "sale_id",
}

# Short entity name of each feed, as used in table names.
FEED_ENTITIES = {
    "customer_feed": "customers",
    "product_feed": "products",
    "store_feed": "stores",
    "sale_feed": "sales",
}


def read_feed(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """One feed as a DataFrame over ``<feeds_dir>/<name>.parquet``."""
    if name not in (*FEED_NAMES, *PLANNING_FEEDS):
        raise ValueError(f"unknown feed {name!r}")
    return spark.read.parquet(f"{feeds_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Feeds:
    """The four landed feeds of one delivery set."""

    customers: DataFrame
    products: DataFrame
    stores: DataFrame
    sales: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, feeds_dir: str) -> "Feeds":
        return cls(
            customers=read_feed(spark, feeds_dir, "customer_feed"),
            products=read_feed(spark, feeds_dir, "product_feed"),
            stores=read_feed(spark, feeds_dir, "store_feed"),
            sales=read_feed(spark, feeds_dir, "sale_feed"),
        )

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "customer_feed": self.customers,
            "product_feed": self.products,
            "store_feed": self.stores,
            "sale_feed": self.sales,
        }

    def landed_until(self, cut) -> "Feeds":
        """The rows of files that had landed by ``cut`` (inclusive)."""
        from pyspark.sql import functions as F

        def keep(df: DataFrame) -> DataFrame:
            return df.filter(F.col("landed_at") <= F.lit(cut))

        return Feeds(keep(self.customers), keep(self.products), keep(self.stores), keep(self.sales))
