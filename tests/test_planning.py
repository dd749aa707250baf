"""Demand forecasts and profit drivers on made-up sales with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lojastar import jobs
from lojastar.operators.planning import demand_forecast, profit_change_drivers

SALES = "product_id long, day string, quantity int, net_amount decimal(18,2), day_cost decimal(10,2)"


def sales(spark, rows):
    rows = [(*r, *(None,) * (5 - len(r))) for r in rows]
    return spark.createDataFrame(rows, SALES).withColumn("sale_timestamp", F.concat("day", F.lit(" 12:00:00")).cast("timestamp_ntz"))


def test_forecast_is_the_median_of_past_periods(spark):
    end = dt.date(2025, 12, 1)

    def ago(days):
        return str(end - dt.timedelta(days))

    rows = [(1, ago(0), 4), (1, ago(27), 1), (1, ago(28), 100), (1, ago(60), 7)]  # periods of 5, 100 and 7 units
    rows += [(2, ago(60), 9), (2, ago(-5), 50)]  # nothing in the last two periods; a later sale doesn't count
    rows += [(3, ago(28 * 15), 8), (4, ago(-28), 3)]  # long ago; only after the day
    for as_of in (str(end), None):
        found = {r.product_id: (r.previous_units, r.expected_units, r.high_units) for r in demand_forecast(sales(spark, rows), as_of).collect()}
        assert found == {1: (5, 7.0, 100.0), 2: (0, 0.0, 9.0), 3: (0, 0.0, 0.0)}
    assert demand_forecast(sales(spark, rows).limit(0)).count() == 0


def test_forecast_beats_the_last_period_and_its_stock_lasts(spark, small_dir):
    fact = jobs.gold_fact_sales(spark, small_dir, publish=False)
    last = fact.agg(F.max(F.to_date("sale_timestamp"))).first()[0]
    sold = fact.where(F.to_date("sale_timestamp") > F.lit(last - dt.timedelta(28))).groupBy("product_id").agg(F.sum("quantity").alias("units"))
    rows = jobs.product_demand_forecast(spark, small_dir).join(sold, "product_id", "left").fillna(0).collect()
    assert sum(abs(r.units - r.expected_units) for r in rows) <= sum(abs(r.units - r.previous_units) for r in rows)
    assert sum(r.units <= r.high_units for r in rows) >= 0.8 * len(rows)


def test_profit_effects_add_up(spark):
    # product 1: 2 units at 10.00 costing 6.00, then 3 at 9.00 costing 7.00; 2 leaves, 3 is new
    rows = [(1, "2025-01-05", 2, Decimal(20), Decimal(6)), (2, "2025-01-06", 1, Decimal(10), Decimal(4)), (9, "2025-01-07", 1, Decimal(10), None)]
    rows += [(1, "2025-02-05", 3, Decimal(27), Decimal(7)), (3, "2025-02-28", 1, Decimal(5), Decimal(8))]
    products = spark.createDataFrame([(k, "Casa") for k in (1, 2, 3, 9)], "product_id long, category string")
    found = profit_change_drivers(sales(spark, rows), products).collect()
    assert [tuple(r) for r in found] == [(dt.date(2025, 2, 1), "Casa", *map(Decimal, (14, 3, 4, -3, -3, -9)))]
    assert profit_change_drivers(sales(spark, rows[:3]), products).count() == 0
