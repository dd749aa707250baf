"""Gold layer: the star schema and its marts.

The fact holds one row per valid sale with exact cent amounts. The marts are
grouped aggregates of the fact; Spark computes them with partial aggregation
before the shuffle, so a hot key (the online store, the walk-in customer) is
combined on the map side and costs one row per task in the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lojastar.functions.cleaning import date_key, money
from lojastar.functions.numeric import AMOUNT, mean_half_up, total
from lojastar.operators.dedup import keep_latest_per_key
from lojastar.operators.silver import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_COLUMNS,
    PRODUCT_ATTRIBUTES,
    PRODUCT_COLUMNS,
    STORE_ATTRIBUTES,
    STORE_COLUMNS,
)
from lojastar.sources.lake import Lakehouse

FACT_COLUMNS = (
    "sale_id",
    "customer_id",
    "product_id",
    "store_id",
    "date_id",
    "quantity",
    "unit_price",
    "discount",
    "gross_amount",
    "net_amount",
    "total_cost",
    "profit",
    "payment_method",
    "sale_timestamp",
)


def dim_customers(silver_customers: DataFrame) -> DataFrame:
    return silver_customers.filter("valid").select(*CUSTOMER_COLUMNS)


def dim_products(silver_products: DataFrame) -> DataFrame:
    return silver_products.filter("valid").select(*PRODUCT_COLUMNS[:-1])


def dim_stores(silver_stores: DataFrame) -> DataFrame:
    return silver_stores.filter("valid").select(*STORE_COLUMNS)


def dim_date(valid_sales: DataFrame) -> DataFrame:
    """One row per local calendar date with at least one valid sale."""
    days = valid_sales.select(F.to_date("sale_timestamp").alias("date")).distinct()
    d = F.col("date")
    return days.select(
        d,
        date_key(d).alias("date_id"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "MMMM").alias("month_name"),
    )


AMOUNT_COLUMNS = ("date_id", "gross_amount", "net_amount", "total_cost", "profit")


def price_sales(sales: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Add the fact amounts to sales, priced at the product's current cost.

    The cost comes from ``products`` (a labelled silver products frame, valid
    rows only) or, when it is not given, from the ``_product_cost`` column
    that labelling carries. Every other column of ``sales`` is kept. No
    rounding happens: all amounts are exact in cents.
    """
    if products is None:
        joined = sales.withColumn("_cost", F.col("_product_cost"))
    else:
        costs = products.filter("valid").select(F.col("product_id").alias("_priced_product"), F.col("cost").alias("_cost"))
        joined = sales.join(costs, F.col("product_id") == F.col("_priced_product"), "left").drop("_priced_product")
    gross = (F.col("quantity") * F.col("unit_price")).cast(AMOUNT)
    net = (gross - F.col("discount")).cast(AMOUNT)
    cost = (F.col("quantity") * F.col("_cost")).cast(AMOUNT)
    return joined.withColumns(
        {
            "date_id": date_key(F.to_date("sale_timestamp")),
            "gross_amount": gross,
            "net_amount": net,
            "total_cost": cost,
            "profit": (net - cost).cast(AMOUNT),
        }
    ).drop("_cost")


def fact_sales(valid_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Valid sales with amounts priced at the product's current cost.

    Every valid sale has a valid product, so each gets a cost.
    """
    return price_sales(valid_sales, products).select(*FACT_COLUMNS)


def with_day_cost(fact: DataFrame, cost_feed: DataFrame) -> DataFrame:
    """The fact with ``sale_date`` and ``day_cost``, the product cost valid on the day of sale.

    Unusable costs (no product, no day, not above 0) are ignored. Each cost holds
    until the product's next one, so the periods never overlap and the join on
    product and period keeps one row per sale. Before the first cost ``day_cost`` is null.
    """
    costs = cost_feed.withColumn("day_cost", money(F.col("cost"))).where(
        "product_id IS NOT NULL AND valid_from IS NOT NULL AND day_cost > 0"
    )
    current = keep_latest_per_key(costs, ["product_id", "valid_from"], ["day_cost"])
    periods = current.select(
        F.col("product_id").alias("_product"),
        "valid_from",
        F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from")).alias("_until"),
        "day_cost",
    )
    sales = fact.withColumn("sale_date", F.to_date("sale_timestamp"))
    holds = (
        (F.col("product_id") == F.col("_product"))
        & (F.col("sale_date") >= F.col("valid_from"))
        & (F.col("_until").isNull() | (F.col("sale_date") < F.col("_until")))
    )
    return sales.join(periods, holds, "left").drop("_product", "valid_from", "_until")


def sales_at_day_cost(fact: DataFrame, cost_feed: DataFrame) -> DataFrame:
    """Each sale's profit at the cost of its day, beside the profit at the current cost."""
    return with_day_cost(fact, cost_feed).select(
        "sale_id",
        "product_id",
        "sale_date",
        "day_cost",
        (F.col("net_amount") - F.col("quantity") * F.col("day_cost")).cast(AMOUNT).alias("day_profit"),
        F.col("profit").alias("current_profit"),
    )


def sale_sums(*names: str) -> list[Column]:
    """Sums of sales by name; all of them add up over parts of the fact."""
    sums = {
        "revenue": total(F.col("net_amount")),
        "profit": total(F.col("profit")),
        "units_sold": F.sum("quantity").cast("bigint"),
        "orders": F.count("sale_id"),
        "tickets": F.count("net_amount"),
    }
    return [sums[name].alias(name) for name in names]


def daily_mart(sums: DataFrame) -> DataFrame:
    """The daily mart from the sums and distinct customers of each date_id."""
    average = mean_half_up(F.col("revenue"), F.col("tickets")).alias("average_ticket")
    return sums.select("date_id", "revenue", "profit", "units_sold", "customers", average)


def customer_mart(sums: DataFrame) -> DataFrame:
    """The customer mart from the sums and the last purchase of each customer."""
    average = mean_half_up(F.col("revenue"), F.col("tickets")).alias("average_ticket")
    renamed = [F.col("orders").alias("total_orders"), F.col("revenue").alias("total_spent")]
    return sums.select("customer_id", *renamed, average, "last_purchase")


def sales_daily(fact: DataFrame) -> DataFrame:
    """Per date_id: revenue, profit, units, distinct buying customers, average ticket."""
    customers = F.countDistinct("customer_id").alias("customers")
    return daily_mart(fact.groupBy("date_id").agg(*sale_sums("revenue", "profit", "units_sold", "tickets"), customers))


def product_performance(fact: DataFrame) -> DataFrame:
    return fact.groupBy("product_id").agg(*sale_sums("units_sold", "revenue", "profit", "orders"))


def store_performance(fact: DataFrame) -> DataFrame:
    return fact.groupBy("store_id").agg(*sale_sums("revenue", "profit", "units_sold", "orders"))


def customer_360(fact: DataFrame) -> DataFrame:
    last = F.max("sale_timestamp").alias("last_purchase")
    return customer_mart(fact.groupBy("customer_id").agg(*sale_sums("orders", "revenue", "tickets"), last))


class Gold:
    """Star schema built from a :class:`~lojastar.operators.silver.Silver`."""

    def __init__(self, silver):
        self.silver = silver
        self.valid_sales = silver.valid_sales()
        # the fact with the attributes of each sale's customer, product and store
        self.wide_fact = price_sales(self.valid_sales)
        self.fact = self.wide_fact.select(*FACT_COLUMNS)

    def with_attributes(self, dimensions: Sequence[str]) -> DataFrame:
        """The fact with at least the attributes of the named dimensions."""
        return self.wide_fact

    def dim_customers(self) -> DataFrame:
        return dim_customers(self.silver.customers)

    def dim_products(self) -> DataFrame:
        return dim_products(self.silver.products)

    def dim_stores(self) -> DataFrame:
        return dim_stores(self.silver.stores)

    def dim_date(self) -> DataFrame:
        return dim_date(self.valid_sales)


class StoredGold:
    """The star schema as an earlier refresh wrote it, for reports that need no rebuild."""

    ATTRIBUTES = {
        "customers": ("customer_id", CUSTOMER_ATTRIBUTES),
        "products": ("product_id", PRODUCT_ATTRIBUTES),
        "stores": ("store_id", STORE_ATTRIBUTES),
    }

    def __init__(self, lake: Lakehouse):
        self.lake = lake
        self.fact = lake.read("gold", "fact_sales")

    def with_attributes(self, dimensions: Sequence[str]) -> DataFrame:
        """The fact joined to the named dimensions only; every sale has its parents."""
        out = self.fact
        for name in dimensions:
            key, attributes = self.ATTRIBUTES[name]
            shown = [F.col(column).alias(alias) for alias, column in attributes]
            out = out.join(self.lake.read("gold", f"dim_{name}").select(key, *shown), key, "left")
        return out

    def dim_customers(self) -> DataFrame:
        return self.lake.read("gold", "dim_customers")

    def dim_products(self) -> DataFrame:
        return self.lake.read("gold", "dim_products")

    def dim_stores(self) -> DataFrame:
        return self.lake.read("gold", "dim_stores")
