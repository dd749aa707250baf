"""Store revenue against its plan and against its own recent past.

Both reports first reduce the fact to one row per store and week or day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lojastar.functions.numeric import AMOUNT, TOTAL, mean_half_up, pct_half_up, total
from lojastar.operators.dedup import keep_latest_per_key

BASELINE_DAYS = 28


def revenue_vs_target(fact: DataFrame, target_feed: DataFrame) -> DataFrame:
    """Revenue and target per store and ISO week found among sales or targets.

    Of several targets for a week the latest landed counts, even if it is null;
    within one file the smallest. Targets without a store or week are ignored.
    """
    week = ["store_id", "iso_year", "iso_week"]
    day = F.to_date("sale_timestamp")
    revenue = fact.groupBy(
        "store_id", F.extract(F.lit("YEAROFWEEK"), day).cast("int").alias("iso_year"), F.weekofyear(day).alias("iso_week")
    ).agg(total(F.col("net_amount")).alias("revenue"))
    planned = F.when(~F.isnan("target_revenue"), F.col("target_revenue")).try_cast(AMOUNT)
    targets = target_feed.withColumn("target", planned).dropna(subset=week)
    targets = keep_latest_per_key(targets, week, ["target"]).select(*week, "target")
    both = revenue.join(targets, week, "full").withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(TOTAL))
    return both.select(
        *week,
        "revenue",
        "target",
        (F.col("revenue") - F.col("target")).cast(TOTAL).alias("gap"),
        pct_half_up(F.col("revenue"), F.col("target")).alias("attainment_pct"),
    )


def revenue_anomalies(fact: DataFrame, deviations: float = 3) -> DataFrame:
    """Every calendar day of each store, flagged where revenue is far from its baseline.

    The baseline is the store's revenue on the 28 days before; a day is flagged
    when it differs from their mean by more than ``deviations`` standard
    deviations. In whole cents, with n days, sum s and sum of squares q, that is
    ``(n * x - s)^2 > deviations^2 * (n * q - s^2)``, which needs no rounding.
    """
    daily = fact.groupBy("store_id", F.to_date("sale_timestamp").alias("date")).agg(total(F.col("net_amount")).alias("revenue"))
    spans = daily.groupBy("store_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    end = F.max("last").over(Window.partitionBy())  # over one row per store
    days = spans.withColumn("_end", end).select("store_id", F.explode(F.sequence("first", "_end")).alias("date"))
    filled = days.join(daily, ["store_id", "date"], "left").withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(TOTAL))

    before = Window.partitionBy("store_id").orderBy("date").rowsBetween(-BASELINE_DAYS, -1)
    whole = "decimal(38,0)"
    cents = (F.col("revenue") * 100).cast(whole)
    sums = filled.withColumn("_cents", cents).select(
        "store_id",
        "date",
        "revenue",
        "_cents",
        F.count("*").over(before).alias("_days"),
        F.sum("revenue").over(before).cast(TOTAL).alias("_sum"),
        F.sum("_cents").over(before).cast(whole).alias("_s"),
        F.sum((F.col("_cents") * F.col("_cents")).cast(whole)).over(before).cast(whole).alias("_q"),
    )
    full = F.col("_days") == BASELINE_DAYS
    distance = (F.col("_cents") * BASELINE_DAYS - F.col("_s")).cast(whole)
    spread = (F.col("_q") * BASELINE_DAYS - F.col("_s") * F.col("_s")).cast(whole)
    far = (distance * distance).cast(whole) > spread * F.lit(str(deviations)).cast("decimal(6,3)") * F.lit(str(deviations)).cast("decimal(6,3)")
    return sums.select(
        "store_id",
        "date",
        "revenue",
        F.when(full, mean_half_up(F.col("_sum"), F.lit(BASELINE_DAYS))).alias("expected"),
        F.coalesce(full & far, F.lit(False)).alias("anomaly"),
    )
