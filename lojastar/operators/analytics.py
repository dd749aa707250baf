"""Analytics over the star schema: the wide sales view and dashboard reports.

:func:`sales_view` shows each sale with the attributes of the dimensions a report
needs. They ride along with the joins that check a sale's parents, so no report
joins a dimension again.

Reports group first and sort or window the grouped rows afterwards, so the
only unpartitioned steps (a global sort, an ``OVER ()`` total) see one row per
group, never the fact's rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lojastar.functions.cleaning import month_start
from lojastar.functions.numeric import div_half_up, mean_half_up, pct_half_up, total
from lojastar.operators.components import durable
from lojastar.operators.silver import CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES, STORE_ATTRIBUTES

ALL_DIMENSIONS = ("customers", "products", "stores")

VIEW_COLUMNS = (
    "sale_id",
    "sale_timestamp",
    "date",
    "year",
    "month",
    "day",
    "customer_id",
    "customer_name",
    "city",
    "state",
    "product_id",
    "product_name",
    "category",
    "brand",
    "store_id",
    "store_name",
    "region",
    "quantity",
    "unit_price",
    "discount",
    "gross_amount",
    "net_amount",
    "total_cost",
    "profit",
    "payment_method",
)


DIMENSION_COLUMNS = {
    "customers": ("customer_id", *(name for name, _ in CUSTOMER_ATTRIBUTES)),
    "products": ("product_id", *(name for name, _ in PRODUCT_ATTRIBUTES)),
    "stores": ("store_id", *(name for name, _ in STORE_ATTRIBUTES)),
}


def sales_view(gold, dimensions: Sequence[str] = ALL_DIMENSIONS) -> DataFrame:
    """Fact rows with date parts and the attributes of the chosen dimensions.

    Over freshly built gold the attributes come from the join that checked each
    sale's parents; over stored gold only the chosen dimensions are joined.
    Columns of other dimensions are left out.
    """
    left_out = {c for name, columns in DIMENSION_COLUMNS.items() if name not in dimensions for c in columns}
    dated = gold.with_attributes(dimensions).withColumns(
        {
            "date": F.to_date("sale_timestamp"),
            "year": F.year("sale_timestamp"),
            "month": F.month("sale_timestamp"),
            "day": F.dayofmonth("sale_timestamp"),
        }
    )
    return dated.select(*(c for c in VIEW_COLUMNS if c not in left_out))


def _kpis(view: DataFrame) -> DataFrame:
    g = view.agg(
        F.count("sale_id").alias("total_sales"),
        total(F.col("net_amount")).alias("_revenue"),
        total(F.col("profit")).alias("_profit"),
        F.count("net_amount").alias("_n"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
    )
    return g.select(
        "total_sales",
        F.col("_revenue").alias("total_revenue"),
        F.col("_profit").alias("total_profit"),
        pct_half_up(F.col("_profit"), F.col("_revenue")).alias("avg_profit_margin"),
        mean_half_up(F.col("_revenue"), F.col("_n")).alias("average_ticket"),
        "units_sold",
    )


def dashboard_kpis(view: DataFrame) -> DataFrame:
    """One row of headline figures over all rows of the view."""
    return _kpis(view)


def slice_view(
    view: DataFrame,
    first_date=None,
    last_date=None,
    regions: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """The global dashboard filters: an inclusive date period, regions, categories.

    An absent bound or list means no restriction; a null region or category
    never matches a given list.
    """
    out = view
    if first_date is not None:
        out = out.filter(F.col("date") >= F.lit(first_date).cast("date"))
    if last_date is not None:
        out = out.filter(F.col("date") <= F.lit(last_date).cast("date"))
    if regions is not None:
        out = out.filter(F.col("region").isin(list(regions)))
    if categories is not None:
        out = out.filter(F.col("category").isin(list(categories)))
    return out


def dashboard_slice(view: DataFrame, first_date=None, last_date=None, regions=None, categories=None) -> DataFrame:
    return _kpis(slice_view(view, first_date, last_date, regions, categories))


# The panels of the dashboard, each with the columns it groups by.
PANELS = {
    "kpi": (),
    "day": ("date",),
    "region": ("region",),
    "category": ("category",),
    "payment": ("payment_method",),
    "product": ("product_name", "category"),
    "store": ("store_name", "region"),
}
TOP_PANELS = ("product", "store")


def panel_sums(view: DataFrame) -> DataFrame:
    """``(panel, label, label2)`` with the sums of each group of every panel, from one pass over the view.

    Each task sums up its sales for all panels at once, so the shuffle moves groups, not sales.
    """
    columns = list(dict.fromkeys(c for keys in PANELS.values() for c in keys))
    sums = view.groupingSets([list(keys) for keys in PANELS.values()], *columns).agg(
        F.grouping_id().alias("_left_out"),
        F.count("sale_id").alias("sales"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        total(F.col("net_amount")).alias("revenue"),
        total(F.col("profit")).alias("profit"),
    )
    panel, labels = F.lit(None).cast("string"), [F.lit(None).cast("string")] * 2
    for name, keys in PANELS.items():
        # one bit per column, set where the panel does not group by it
        here = F.col("_left_out") == sum(1 << k for k, c in enumerate(reversed(columns)) if c not in keys)
        panel = F.when(here, name).otherwise(panel)
        for k, key in enumerate(keys):
            labels[k] = F.when(here, F.col(key).cast("string")).otherwise(labels[k])
    return sums.select(
        panel.alias("panel"), *(label.alias(alias) for label, alias in zip(labels, ("label", "label2"))), "sales", "units_sold", "revenue", "profit"
    )


def dashboard_report(view: DataFrame, k: int = 10) -> DataFrame:
    """Every dashboard panel over one (sliced) sales view, one row per group of a panel.

    ``product`` and ``store`` keep the ``k`` groups of highest revenue. The share of
    a group is taken from the ``kpi`` row by a window over the finished panel rows.
    Without any sale the ``kpi`` row remains, with 0 sales.
    """
    sums = durable(panel_sums(view))
    by_revenue = (F.col("revenue").desc_nulls_last(), F.asc_nulls_last("label"), F.asc_nulls_last("label2"))
    tops = [sums.where(F.col("panel") == name).orderBy(*by_revenue).limit(k) for name in TOP_PANELS]
    kpi = sums.where("panel = 'kpi'").agg(
        F.lit("kpi").alias("panel"), *(F.lit(None).cast("string").alias(label) for label in ("label", "label2")),
        F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"), *(F.max(c).alias(c) for c in ("units_sold", "revenue", "profit")),
    )
    others = sums.where(~F.col("panel").isin("kpi", *TOP_PANELS))
    all_sales = F.max(F.when(F.col("panel") == "kpi", F.col("sales"))).over(Window.partitionBy())
    return reduce(DataFrame.unionByName, [kpi, others, *tops]).select(
        "*",
        pct_half_up(F.col("profit"), F.col("revenue")).alias("margin_pct"),
        mean_half_up(F.col("revenue"), F.col("sales")).alias("average_ticket"),
        pct_half_up(F.col("sales"), all_sales).alias("share_pct"),
    )


def revenue_trend(view: DataFrame) -> DataFrame:
    return (
        view.groupBy("date")
        .agg(total(F.col("net_amount")).alias("revenue"), total(F.col("profit")).alias("profit"))
        .orderBy("date")
    )


def region_summary(view: DataFrame) -> DataFrame:
    return (
        view.groupBy("region")
        .agg(
            total(F.col("net_amount")).alias("revenue"),
            total(F.col("profit")).alias("profit"),
            F.count("sale_id").alias("sales"),
        )
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("region").asc_nulls_last())
    )


def category_summary(view: DataFrame) -> DataFrame:
    g = view.groupBy("category").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        total(F.col("net_amount")).alias("revenue"),
        total(F.col("profit")).alias("profit"),
    )
    return g.select(
        "category",
        "units_sold",
        "revenue",
        "profit",
        pct_half_up(F.col("profit"), F.col("revenue")).alias("margin_pct"),
    ).orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last())


def top_products(view: DataFrame, k: int = 10) -> DataFrame:
    """The k (product_name, category) groups with the highest revenue."""
    g = view.groupBy("product_name", "category").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        total(F.col("net_amount")).alias("revenue"),
        total(F.col("profit")).alias("profit"),
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("product_name").asc_nulls_last(), F.col("category").asc_nulls_last()]
    return g.orderBy(*order).limit(k)


def top_stores(view: DataFrame, k: int = 10) -> DataFrame:
    """The k (store_name, region) groups with the highest revenue."""
    g = view.groupBy("store_name", "region").agg(
        F.count("sale_id").alias("sales"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        total(F.col("net_amount")).alias("revenue"),
        total(F.col("profit")).alias("profit"),
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("store_name").asc_nulls_last(), F.col("region").asc_nulls_last()]
    return g.orderBy(*order).limit(k)


def payment_share(view: DataFrame) -> DataFrame:
    """Sales, revenue and share of sale count per payment method.

    The share's denominator is a window total over the grouped rows, one per
    payment method, so the unpartitioned window never sees fact rows.
    """
    g = view.groupBy("payment_method").agg(
        F.count("sale_id").alias("sales"),
        total(F.col("net_amount")).alias("revenue"),
    )
    all_sales = F.sum("sales").over(Window.partitionBy())
    return g.select(
        "payment_method",
        "sales",
        "revenue",
        pct_half_up(F.col("sales"), all_sales).alias("sales_share_pct"),
    ).orderBy(F.col("revenue").desc_nulls_last(), F.col("payment_method").asc_nulls_last())


def sales_totals(fact: DataFrame) -> DataFrame:
    g = fact.agg(
        total(F.col("net_amount")).alias("revenue"),
        total(F.col("profit")).alias("profit"),
        F.count("net_amount").alias("_n"),
    )
    return g.select("revenue", "profit", mean_half_up(F.col("revenue"), F.col("_n")).alias("average_ticket"))


def revenue_by_region(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue per region of fact rows whose store is in the store dimension."""
    joined = fact.select("store_id", "net_amount").join(stores.select("store_id", "region"), "store_id", "inner")
    return (
        joined.groupBy("region")
        .agg(total(F.col("net_amount")).alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("region").asc_nulls_last())
    )


def top_product_names(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k product names with the highest revenue; namesakes merge."""
    joined = fact.select("product_id", "quantity", "net_amount").join(
        products.select("product_id", "product_name"), "product_id", "inner"
    )
    g = joined.groupBy("product_name").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        total(F.col("net_amount")).alias("revenue"),
    )
    return g.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_name").asc_nulls_last()).limit(k)


def monthly_region_category(view: DataFrame) -> DataFrame:
    g = view.groupBy(month_start(F.col("sale_timestamp")).alias("month"), "region", "category").agg(
        total(F.col("net_amount")).alias("revenue"),
        total(F.col("profit")).alias("profit"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.count("sale_id").alias("sales"),
    )
    return g.select(
        "month",
        "region",
        "category",
        "revenue",
        "profit",
        "units_sold",
        "sales",
        pct_half_up(F.col("profit"), F.col("revenue")).alias("margin_pct"),
    )


def store_rank_in_region(view: DataFrame) -> DataFrame:
    """Each store's revenue, competition rank and share within its region.

    The window is partitioned by region over one row per store.
    """
    g = view.groupBy("store_id", "store_name", "region").agg(total(F.col("net_amount")).alias("revenue"))
    by_region = Window.partitionBy("region")
    ranked = Window.partitionBy("region").orderBy(F.col("revenue").desc())
    return g.select(
        "store_id",
        "store_name",
        "region",
        "revenue",
        F.rank().over(ranked).cast("int").alias("rank_in_region"),
        pct_half_up(F.col("revenue"), F.sum("revenue").over(by_region)).alias("region_share_pct"),
    )


def monthly_revenue_growth(view: DataFrame) -> DataFrame:
    """Revenue per region and month against the calendar month just before."""
    g = view.groupBy("region", month_start(F.col("sale_timestamp")).alias("month")).agg(
        total(F.col("net_amount")).alias("revenue")
    )
    w = Window.partitionBy("region").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_revenue = F.lag("revenue").over(w)
    with_prev = g.select(
        "region",
        "month",
        "revenue",
        F.when(prev_month == F.add_months(F.col("month"), -1), prev_revenue).alias("previous_revenue"),
    )
    return with_prev.select(
        "region",
        "month",
        "revenue",
        "previous_revenue",
        pct_half_up(F.col("revenue") - F.col("previous_revenue"), F.col("previous_revenue")).alias("growth_pct"),
    )


def running_store_revenue(fact: DataFrame) -> DataFrame:
    """Daily revenue per store with its running total over the store's days."""
    g = fact.groupBy("store_id", F.to_date("sale_timestamp").alias("date")).agg(
        total(F.col("net_amount")).alias("daily_revenue")
    )
    w = Window.partitionBy("store_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return g.select("store_id", "date", "daily_revenue", F.sum("daily_revenue").over(w).cast("decimal(38,2)").alias("cumulative_revenue"))


def hourly_weekday_profile(fact: DataFrame) -> DataFrame:
    g = fact.groupBy(
        F.dayofweek("sale_timestamp").alias("day_of_week"), F.hour("sale_timestamp").alias("hour")
    ).agg(F.count(F.lit(1)).alias("sales"), total(F.col("net_amount")).alias("revenue"), F.count("net_amount").alias("_n"))
    return g.select(
        "day_of_week", "hour", "sales", "revenue", mean_half_up(F.col("revenue"), F.col("_n")).alias("average_ticket")
    )


def brand_margin(view: DataFrame) -> DataFrame:
    g = view.groupBy("brand", "category").agg(
        total(F.col("net_amount")).alias("revenue"),
        total(F.col("profit")).alias("profit"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
    )
    return g.select(
        "brand",
        "category",
        "revenue",
        "profit",
        "units_sold",
        pct_half_up(F.col("profit"), F.col("revenue")).alias("margin_pct"),
    ).orderBy(F.col("revenue").desc_nulls_last(), F.col("brand").asc_nulls_last(), F.col("category").asc_nulls_last())


def loss_making_sales(fact: DataFrame) -> DataFrame:
    return (
        fact.filter(F.col("profit") < 0)
        .select("sale_id", "product_id", "store_id", "net_amount", "total_cost", "profit")
        .orderBy(F.col("profit").asc(), F.col("sale_id").asc())
    )


def customer_state_summary(view: DataFrame) -> DataFrame:
    """Buyers, sales and revenue per customer state, with revenue per buyer."""
    g = view.groupBy("state").agg(
        F.countDistinct("customer_id").alias("buyers"),
        F.count("sale_id").alias("sales"),
        total(F.col("net_amount")).alias("revenue"),
    )
    return g.select(
        "state", "buyers", "sales", "revenue", div_half_up(F.col("revenue"), F.col("buyers")).alias("revenue_per_buyer")
    )


def discount_by_payment(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_if(F.col("discount") > 0).alias("discounted_sales"),
        total(F.col("discount")).alias("discount_total"),
        total(F.col("gross_amount")).alias("_gross"),
    )
    return g.select(
        "payment_method",
        "sales",
        "discounted_sales",
        "discount_total",
        pct_half_up(F.col("discount_total"), F.col("_gross")).alias("discount_rate_pct"),
    )


def customer_cohort_revenue(fact: DataFrame) -> DataFrame:
    """Buyers and revenue per first-purchase month and activity month.

    Rows are first reduced to one per (customer, month) with a partial
    aggregate, so the per-customer window that finds the cohort sees at most
    one row per active month, however many sales a customer has.
    """
    monthly = fact.groupBy("customer_id", month_start(F.col("sale_timestamp")).alias("activity_month")).agg(
        total(F.col("net_amount")).alias("revenue")
    )
    cohort = F.min("activity_month").over(Window.partitionBy("customer_id"))
    tagged = monthly.withColumn("cohort_month", cohort)
    return tagged.groupBy("cohort_month", "activity_month").agg(
        F.count("customer_id").alias("buyers"),
        total(F.col("revenue")).alias("revenue"),
    )


def top_customers_per_state(view: DataFrame, k: int = 5) -> DataFrame:
    """The k biggest spenders of each customer state.

    ``row_number() <= k`` lets Spark limit each state's candidates to k per
    task before the shuffle, so a populous state does not gather every
    customer into one task.
    """
    per_customer = view.groupBy("state", "customer_id").agg(
        total(F.col("net_amount")).alias("total_spent"),
        F.count("sale_id").alias("sales"),
    )
    w = Window.partitionBy("state").orderBy(F.col("total_spent").desc(), F.col("customer_id").asc())
    ranked = per_customer.withColumn("rank_in_state", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank_in_state") <= k).select("state", "rank_in_state", "customer_id", "total_spent", "sales")


def monthly_repeat_customers(fact: DataFrame) -> DataFrame:
    """Per month: buyers, how many had bought in an earlier month, and the repeat rate.

    Sales are first reduced to one row per (customer, month), so the window
    that finds each customer's first month sees at most one row per month.
    """
    active = fact.select("customer_id", month_start(F.col("sale_timestamp")).alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    tagged = active.withColumn("_returning", F.col("month") > first)
    g = tagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if("_returning").alias("returning_buyers"),
    )
    return g.select(
        "month",
        "buyers",
        (F.col("buyers") - F.col("returning_buyers")).alias("new_buyers"),
        "returning_buyers",
        pct_half_up(F.col("returning_buyers"), F.col("buyers")).alias("repeat_rate_pct"),
    )


def discount_depth_by_category(view: DataFrame) -> DataFrame:
    """Sales, revenue and discount per category and discount depth.

    The depth is the line discount as a whole percentage of its gross amount,
    rounded half up, which shows the promotion levels in use and the lines
    discounted beyond them.
    """
    depth = div_half_up(F.col("discount") * F.lit(100), F.col("gross_amount"), 0).cast("int")
    g = view.groupBy("category", depth.alias("discount_pct")).agg(
        F.count(F.lit(1)).alias("sales"),
        total(F.col("net_amount")).alias("revenue"),
        total(F.col("discount")).alias("discount_total"),
    )
    return g.select("category", "discount_pct", "sales", "revenue", "discount_total")
