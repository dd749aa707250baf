"""Purchasing and pricing: expected demand, and why profit changed.

Both first reduce the sales to one row per product and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lojastar.functions.cleaning import month_start
from lojastar.functions.numeric import TOTAL, div_half_up, total
from lojastar.operators.components import durable

PERIOD_DAYS = 28
PERIODS = 12


def demand_forecast(fact: DataFrame, as_of: str | None = None, days: int = PERIOD_DAYS, periods: int = PERIODS) -> DataFrame:
    """Units of each product expected in the ``days`` after ``as_of``, and a stock that should last.

    A product's past is cut into periods of ``days`` that end with ``as_of``. Its expected units are the median
    of the last ``periods`` of them since its first sale, which a single bulk order doesn't move. The stock is the most it sold
    in one of these: of 13 like periods, the last is the highest once in 13. ``previous_units`` are those of the last period.
    ``as_of`` defaults to ``days`` before the latest sale; later sales are not looked at.
    """
    daily = durable(fact.groupBy("product_id", F.to_date("sale_timestamp").alias("day")).agg(F.sum("quantity").alias("units")))
    end = F.lit(as_of).cast("date") if as_of else F.date_sub(F.lit(daily.agg(F.max("day")).first()[0]).cast("date"), days)
    sold = daily.where(F.col("day") <= end).groupBy(
        "product_id", F.floor(F.datediff(end, "day") / days).cast("int").alias("period")
    ).agg(F.sum("units").alias("units"))
    recent = F.when(F.col("period") < periods, F.struct("period", "units"))
    products = sold.groupBy("product_id").agg(F.map_from_entries(F.collect_list(recent)).alias("units"), F.max("period").alias("first"))
    spans = F.sequence(F.lit(0), F.least(F.col("first"), F.lit(periods - 1)))
    units = F.array_sort(F.transform(spans, lambda p: F.coalesce(F.try_element_at("units", p), F.lit(0)))).alias("sorted")
    middle = [F.element_at("sorted", F.floor((F.size("sorted") + k) / 2).cast("int")) for k in (1, 2)]
    return products.select("product_id", F.coalesce(F.try_element_at("units", F.lit(0)), F.lit(0)).cast("bigint").alias("previous_units"), units).select(
        "product_id",
        "previous_units",
        ((middle[0] + middle[1]) / 2).cast("double").alias("expected_units"),
        F.element_at("sorted", -1).cast("double").alias("high_units"),
    )


def profit_change_drivers(costed_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each month's change in profit per category, split into four effects that add up to it.

    ``costed_sales`` are sales with a ``day_cost`` (:func:`~lojastar.operators.gold.with_day_cost`). For a product sold in both
    months, revenue and cost of the month before are scaled to the new number of units: what that
    changes is volume, the rest is price and cost. A product sold in only one of them is a change of range.
    """
    money = {"revenue": total(F.col("net_amount")), "cost": total(F.col("quantity") * F.col("day_cost"))}
    sums = costed_sales.where("day_cost IS NOT NULL").groupBy("product_id", month_start(F.col("sale_timestamp")).alias("month")).agg(
        F.sum("quantity").cast("bigint").alias("units"), *(value.alias(name) for name, value in money.items())
    )
    # each month's sums count for that month and, as those before, for the next
    both = F.array(
        F.struct("month", "units", "revenue", "cost", *(F.lit(None).cast(t).alias(f"{c}_before") for c, t in (("units", "bigint"), ("revenue", TOTAL), ("cost", TOTAL)))),
        F.struct(
            F.add_months("month", 1).alias("month"), *(F.lit(None).cast(t).alias(c) for c, t in (("units", "bigint"), ("revenue", TOTAL), ("cost", TOTAL))),
            *(F.col(c).alias(f"{c}_before") for c in ("units", "revenue", "cost")),
        ),
    )
    pairs = sums.select("product_id", F.inline(both)).groupBy("product_id", "month").agg(
        *(F.max(c).alias(c) for c in ("units", "revenue", "cost", "units_before", "revenue_before", "cost_before"))
    )
    kept = F.col("units").isNotNull() & F.col("units_before").isNotNull()
    scaled = {c: div_half_up(F.col(f"{c}_before") * F.col("units"), F.col("units_before")) for c in ("revenue", "cost")}
    profit, before = (F.coalesce(F.col(f"revenue{s}") - F.col(f"cost{s}"), F.lit(0)) for s in ("", "_before"))
    effects = {
        "volume_effect": F.when(kept, F.col("scaled_revenue") - F.col("scaled_cost") - before),
        "price_effect": F.when(kept, F.col("revenue") - F.col("scaled_revenue")),
        "cost_effect": F.when(kept, F.col("scaled_cost") - F.col("cost")),
        "range_effect": F.when(~kept, profit - before),
    }
    categories = (
        pairs.withColumns({f"scaled_{c}": value for c, value in scaled.items()})
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("month", "category")
        .agg(
            F.max(F.col("units").isNotNull()).alias("_sold"), total(before).alias("previous_profit"), total(profit).alias("profit"),
            *(F.coalesce(total(value), F.lit(0)).cast(TOTAL).alias(name) for name, value in effects.items()),
        )
    )
    # the first month has none before it, and the month after the last is not over
    sold_in, everything = F.when(F.col("_sold"), F.col("month")), Window.partitionBy()
    bounded = categories.withColumns({"_first": F.min(sold_in).over(everything), "_last": F.max(sold_in).over(everything)})
    return bounded.where("month > _first AND month <= _last").drop("_sold", "_first", "_last")
