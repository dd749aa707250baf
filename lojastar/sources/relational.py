"""Loading the feeds into a constrained relational schema.

The relational schema has primary keys, NOT NULL columns, character limits,
``NUMERIC(10,2)`` money and foreign keys from sales to its parents. Instead
of letting a database reject rows one statement at a time, every constraint
is checked first as one Spark aggregate per table; only when nothing is
violated are the tables written, parents before sales. Loading only new keys
(insert-if-absent) is a left anti join against the target's keys, so a
repeated load adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lojastar.functions import cleaning as C
from lojastar.functions.numeric import MONEY
from lojastar.operators.components import durable
from lojastar.operators.dedup import keep_earliest_per_key
from lojastar.sources.feeds import Feeds
from lojastar.sources.lake import Lakehouse

# --- constraints ---------------------------------------------------------------


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    rule: str
    fails: Callable[[], Column]


def _not_null(table: str, column: str) -> Check:
    return Check(table, column, "not_null", lambda: F.col(column).isNull())


def _max_length(table: str, column: str, limit: int) -> Check:
    return Check(table, column, "max_length", lambda: F.char_length(F.col(column)) > limit)


def _numeric(table: str, column: str) -> Check:
    # NaN, or a value that does not fit NUMERIC(10,2) once rounded to cents
    def fails() -> Column:
        c = F.col(column)
        return c.isNotNull() & (F.isnan(c) | c.try_cast(MONEY).isNull())

    return Check(table, column, "numeric", fails)


def _type(table: str, column: str, parse: Callable[[Column], Column]) -> Check:
    def fails() -> Column:
        c = F.col(column)
        return c.isNotNull() & parse(c).isNull()

    return Check(table, column, "type", fails)


# Constraints of the relational schema, per table: (table, feed attribute, checks).
CONSTRAINTS: list[tuple[str, str, list[Check]]] = [
    (
        "customers",
        "customers",
        [
            _not_null("customers", "customer_id"),
            _not_null("customers", "name"),
            _not_null("customers", "email"),
            _not_null("customers", "created_at"),
            _max_length("customers", "name", 150),
            _max_length("customers", "email", 150),
            _max_length("customers", "city", 100),
            _max_length("customers", "state", 2),
            _type("customers", "created_at", C.date_from_text),
        ],
    ),
    (
        "products",
        "products",
        [
            _not_null("products", "product_id"),
            _not_null("products", "product_name"),
            _not_null("products", "cost"),
            _not_null("products", "price"),
            _not_null("products", "created_at"),
            _max_length("products", "product_name", 200),
            _max_length("products", "category", 100),
            _max_length("products", "brand", 100),
            _numeric("products", "cost"),
            _numeric("products", "price"),
            _type("products", "created_at", C.date_from_text),
        ],
    ),
    (
        "stores",
        "stores",
        [
            _not_null("stores", "store_id"),
            _not_null("stores", "store_name"),
            _max_length("stores", "store_name", 150),
            _max_length("stores", "city", 100),
            _max_length("stores", "state", 2),
            _max_length("stores", "region", 50),
        ],
    ),
    (
        "sales",
        "sales",
        [
            _not_null("sales", "sale_id"),
            _not_null("sales", "customer_id"),
            _not_null("sales", "product_id"),
            _not_null("sales", "store_id"),
            _not_null("sales", "quantity"),
            _not_null("sales", "unit_price"),
            _not_null("sales", "sale_timestamp"),
            _max_length("sales", "payment_method", 50),
            _numeric("sales", "unit_price"),
            _numeric("sales", "discount"),
            _type("sales", "sale_timestamp", C.local_timestamp),
        ],
    ),
]

# Foreign keys of sales: (column, parent feed attribute, parent table).
FOREIGN_KEYS = [
    ("customer_id", "customers", "customers"),
    ("product_id", "products", "products"),
    ("store_id", "stores", "stores"),
]


def constraint_violations(feeds: Feeds) -> DataFrame:
    """One row per (table, column, rule) that some landed row violates.

    Each table is checked in one pass with conditional counts; foreign keys
    are left anti joins against the distinct parent keys.
    """
    parts = []
    for table, attr, checks in CONSTRAINTS:
        df = getattr(feeds, attr)
        labels = [f"{c.column}|{c.rule}" for c in checks]
        counts = df.agg(*[F.count_if(F.coalesce(c.fails(), F.lit(False))).alias(l) for c, l in zip(checks, labels)])
        long = counts.unpivot([], labels, "_check", "violations")
        parts.append(
            long.select(
                F.lit(table).alias("table_name"),
                F.split("_check", r"\|")[0].alias("column_name"),
                F.split("_check", r"\|")[1].alias("rule"),
                F.col("violations").cast("bigint").alias("violations"),
            )
        )
    for column, parent_attr, _parent in FOREIGN_KEYS:
        keys = getattr(feeds, parent_attr).select(F.col(column).alias("_parent")).filter("_parent IS NOT NULL").distinct()
        orphans = feeds.sales.select(column).filter(F.col(column).isNotNull()).join(
            keys, F.col(column) == F.col("_parent"), "left_anti"
        )
        parts.append(
            orphans.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
                F.lit("sales").alias("table_name"), F.lit(column).alias("column_name"), F.lit("foreign_key").alias("rule"), "violations"
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts).filter(F.col("violations") > 0)


def relational_rows(feeds: Feeds) -> dict[str, DataFrame]:
    """The rows a load would write: typed, first landed row per key."""
    customers = keep_earliest_per_key(feeds.customers, "customer_id", ["name", "email", "city", "state", "created_at"])
    products = keep_earliest_per_key(feeds.products, "product_id", ["product_name", "category", "brand", "cost", "price", "created_at"])
    stores = keep_earliest_per_key(feeds.stores, "store_id", ["store_name", "city", "state", "region"])
    sales = keep_earliest_per_key(
        feeds.sales,
        "sale_id",
        ["customer_id", "product_id", "store_id", "quantity", "unit_price", "discount", "payment_method", "sale_timestamp"],
    )
    return {
        "customers": customers.select(
            "customer_id", "name", "email", "city", "state", C.registration_time(F.col("created_at")).alias("created_at")
        ),
        "products": products.select(
            "product_id", "product_name", "category", "brand",
            F.col("cost").cast(MONEY).alias("cost"), F.col("price").cast(MONEY).alias("price"),
            C.registration_time(F.col("created_at")).alias("created_at"),
        ),
        "stores": stores.select("store_id", "store_name", "city", "state", "region"),
        "sales": sales.select(
            "sale_id", "customer_id", "product_id", "store_id", "quantity",
            F.col("unit_price").cast(MONEY).alias("unit_price"),
            F.col("discount").cast(MONEY).alias("discount"),
            "payment_method",
            C.local_timestamp(F.col("sale_timestamp")).alias("sale_timestamp"),
        ),
    }


LOAD_ORDER = ("customers", "products", "stores", "sales")


def constrained_load(feeds: Feeds, write: Callable[[str, DataFrame], None]) -> DataFrame:
    """Validate all four tables, then write them parents first only if nothing is violated.

    ``write(table_name, rows)`` performs one table's load (for example an
    append to a Parquet table or a JDBC write). Returns the violations, which
    are empty when the load happened. They are worked out once, before the load.
    """
    violations = durable(constraint_violations(feeds))
    if violations.isEmpty():
        rows = relational_rows(feeds)
        for table in LOAD_ORDER:
            write(table, rows[table])
    return violations


# --- insert if absent ---------------------------------------------------------------


def absent_rows(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key the target lacks."""
    existing = target.select(F.col(key).alias("_existing")).filter("_existing IS NOT NULL").distinct()
    return rows.join(existing, F.col(key) == F.col("_existing"), "left_anti")


def new_key_writer(lake: Lakehouse, **marks: int) -> Callable[[str, DataFrame], None]:
    """A writer for :func:`constrained_load` that adds only rows whose key the stored
    table lacks, so a repeated load adds nothing. ``marks`` become constant columns of the rows added."""

    def write(table: str, rows: DataFrame) -> None:
        if lake.exists("relational", table):
            rows = absent_rows(lake.read("relational", table), rows, key=rows.columns[0])
        lake.append(rows.withColumns({name: F.lit(value) for name, value in marks.items()}), "relational", table)

    return write


def new_key_rows(target: DataFrame, incoming: DataFrame, key: str, value_columns: Sequence[str]) -> DataFrame:
    """Incoming rows whose non-null key the target lacks, the earliest landed per key."""
    first = keep_earliest_per_key(incoming.filter(F.col(key).isNotNull()), key, value_columns)
    return absent_rows(target, first, key)


def insert_new_keys(spark: SparkSession, target_path: str, incoming: DataFrame, key: str, value_columns: Sequence[str]) -> DataFrame:
    """Append to a Parquet table only the incoming rows with new keys; return the rows added.

    The rows are materialised before the append, so the returned frame does
    not change when the target grows. Loading the same rows again adds none.
    """
    target = spark.read.parquet(target_path)
    added = new_key_rows(target, incoming, key, value_columns).select(*target.columns).checkpoint()
    added.write.mode("append").parquet(target_path)
    return added


def export_new_keys_jdbc(df: DataFrame, url: str, table: str, key: str, properties: dict[str, str]) -> DataFrame:
    """Bulk-load rows with keys the database table lacks over JDBC.

    The existing keys are read with a single-column query, new rows are found
    with a left anti join, and Spark writes them partition by partition (each
    partition on its own connection, in batches).
    """
    spark = df.sparkSession
    existing = spark.read.jdbc(url, f"(SELECT {key} FROM {table}) existing_keys", properties=properties)
    added = df.join(existing, key, "left_anti")
    added.write.jdbc(url, table, mode="append", properties=properties)
    return added
