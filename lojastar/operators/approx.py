"""Approximate aggregates for large data.

Distinct buyers use Spark's HyperLogLog++ (``approx_count_distinct``),
quantiles its Greenwald-Khanna summary (``percentile_approx``): both are
mergeable partial aggregates with fixed-size buffers, so a hot group costs no
more memory than a small one.

Heavy hitters use a weighted Misra-Gries summary. Each task folds its rows,
one Arrow batch at a time, into at most ``counters`` (product, units) pairs;
Spark then adds the summaries of all tasks per product. A product's estimate
never exceeds its true units and falls short by at most ``U / (counters + 1)``
where ``U`` is the total of all units.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lojastar.functions.cleaning import month_start
from lojastar.functions.numeric import total

# relative standard deviation of the distinct-count sketches
DISTINCT_RSD = 0.01
# accuracy of the quantile sketch: rank error at most n / accuracy
QUANTILE_ACCURACY = 10_000


def approx_daily_customers(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return fact.groupBy("date_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"),
        F.count(F.lit(1)).alias("exact_sales"),
    )


def approx_store_buyers(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return fact.groupBy("store_id", month_start(F.col("sale_timestamp")).alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("buyers_estimate"),
        total(F.col("net_amount")).alias("revenue"),
    )


def approx_ticket_quantiles(view: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("net_amount", [0.5, 0.9], accuracy)
    g = view.groupBy("region").agg(F.count("net_amount").alias("n"), q.alias("_q"))
    return g.select(
        "region",
        "n",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
    )


def _misra_gries(counters: int):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="float64")
        units_seen = 0.0
        for batch in batches:
            batch = batch.dropna(subset=["key", "weight"])
            if batch.empty:
                continue
            units_seen += float(batch["weight"].sum())
            summary = summary.add(batch.groupby("key")["weight"].sum().astype("float64"), fill_value=0.0)
            if len(summary) > counters:
                # subtract the (counters+1)-th largest count from all and keep the positive ones
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        out = pd.DataFrame({"key": summary.index.astype("int64"), "weight": summary.values, "is_total": False})
        marker = pd.DataFrame({"key": [0], "weight": [units_seen], "is_total": [True]})
        yield pd.concat([out, marker], ignore_index=True)

    return fold


def heavy_hitters(df: DataFrame, key: str, weight: str, counters: int = 1000) -> DataFrame:
    """Per-task Misra-Gries summaries of ``weight`` by ``key``, added up by key.

    Returns rows (is_total, key, estimate): the summed summary of each key,
    and with ``is_total`` set, the exact total weight seen by each task (the
    key of those rows is meaningless). The per-key rows number at most
    ``counters`` per task before they are added up.
    """
    pairs = df.select(F.col(key).cast("bigint").alias("key"), F.col(weight).cast("double").alias("weight"))
    summaries = pairs.mapInPandas(_misra_gries(counters), "key bigint, weight double, is_total boolean")
    per_key = summaries.groupBy("is_total", "key").agg(F.sum("weight").alias("estimate"))
    return per_key


def approx_top_products(fact: DataFrame, share: float = 0.01, counters: int = 1000) -> DataFrame:
    """Products whose units may reach ``share`` of all units, with estimates.

    Every product with at least ``share`` of the units is reported, none
    below half of it, and each estimate is within ``U / (counters + 1)``.
    The unit total ``U`` is summed from the per-task totals that ride along
    with the summaries, so the fact is scanned once.
    """
    per_key = heavy_hitters(fact, "product_id", "quantity", counters)
    totals = per_key.filter("is_total").agg(F.sum("estimate").alias("_units"))
    candidates = per_key.filter(~F.col("is_total"))
    threshold = F.lit(0.75 * share)
    # one-row total joined to the candidate rows on a constant key
    joined = candidates.withColumn("_one", F.lit(1)).join(
        F.broadcast(totals.withColumn("_one", F.lit(1))), "_one"
    )
    return joined.filter(F.col("estimate") >= threshold * F.col("_units")).select(
        F.col("key").alias("product_id"), F.col("estimate").alias("units_estimate")
    )
