"""Hot keys: one customer, one store and one product carry a third of all sales.

The feeds are made up for the test and written as Parquet, then several jobs
are compared with their reference SQL. Small broadcast thresholds force the
sort-merge joins whose skewed partitions adaptive execution splits.
"""

import datetime as dt
import random

import pandas as pd
import pytest

from lojastar import jobs
from lojastar.oracle import ORACLE_SQL
from tests.compare import assert_same
from tests.test_plans import lazy, plan

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    rnd = random.Random(11)
    root = tmp_path_factory.mktemp("skewed")
    t0 = dt.datetime(2025, 1, 1, tzinfo=UTC)

    def audit(i):
        return f"landing/x/file_{i % 3}.csv", t0 + dt.timedelta(days=i % 3)

    customers = []
    for c in range(1, 301):
        f, t = audit(c)
        customers.append((c, f"Cliente {c}", f"c{c}@example.test", "Recife", "PE" if c % 7 else " pe", "2024-12-01", f, t))
    customers.append((None, "Sem id", "x@example.test", "Natal", "RN", "2024-12-01", "landing/x/file_0.csv", t0))
    products = []
    for p in range(1, 41):
        f, t = audit(p)
        products.append((p, f"Produto {p}", "Casa" if p % 2 else "Moda", "Marca", 10.0 + p, 15.0 + p, "2024-12-01 10:00:00", None, f, t))
    stores = [(s, f"Loja {s}", "Recife", "PE", "Nordeste", "landing/x/file_0.csv", t0) for s in range(1, 6)]
    sales = []
    for i in range(1, 6001):
        hot = i % 3 == 0
        f, t = audit(i)
        sales.append(
            (
                i if i % 97 else None,
                1 if hot else rnd.choice([*range(2, 301), None, 999]),
                1 if hot else rnd.randint(1, 41),
                1 if hot else rnd.choice([1, 2, 3, 4, 5, 77]),
                rnd.choice([1, 2, 3, 0]),
                rnd.choice([9.99, 20.0, 0.0]),
                rnd.choice([0.0, 1.0, -1.0]),
                rnd.choice(["Pix", " Pix", "Boleto"]),
                f"2025-0{rnd.randint(1, 6)}-1{rnd.randint(0, 9)} 1{rnd.randint(0, 9)}:00:00",
                f,
                t,
            )
        )
    frames = {
        "customer_feed": pd.DataFrame(customers, columns=["customer_id", "name", "email", "city", "state", "created_at", "source_file", "landed_at"]),
        "product_feed": pd.DataFrame(products, columns=["product_id", "product_name", "category", "brand", "cost", "price", "created_at", "created_ad", "source_file", "landed_at"]),
        "store_feed": pd.DataFrame(stores, columns=["store_id", "store_name", "city", "state", "region", "source_file", "landed_at"]),
        "sale_feed": pd.DataFrame(sales, columns=["sale_id", "customer_id", "product_id", "store_id", "quantity", "unit_price", "discount", "payment_method", "sale_timestamp", "source_file", "landed_at"]),
    }
    ints = {"customer_id", "product_id", "store_id", "sale_id"}
    for name, df in frames.items():
        for c in df.columns:
            if c in ints:
                df[c] = df[c].astype("Int64")
        if "quantity" in df:
            df["quantity"] = df["quantity"].astype("Int32")
        if "created_ad" in df:
            df["created_ad"] = df["created_ad"].astype("string")
        df.to_parquet(root / f"{name}.parquet", index=False, coerce_timestamps="us")
    return str(root)


@pytest.fixture()
def small_broadcasts(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "name",
    ["silver_sales", "gold_fact_sales", "gold_customer_360", "gold_store_performance", "region_summary", "top_customers_per_state", "orphan_counts"],
)
def test_hot_keys_give_the_same_answers(spark, skewed_dir, small_broadcasts, name):
    assert_same(getattr(jobs, name)(spark, skewed_dir), skewed_dir, ORACLE_SQL[name])


@pytest.fixture()
def small_splits(spark, small_broadcasts):
    """Partitions of a few kilobytes count as large ones do by default."""
    sizes = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    old = {name: spark.conf.get(name) for name in sizes}
    for name, value in sizes.items():
        spark.conf.set(name, value)
    yield
    for name, value in old.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("name", ["duplicate_key_count", "silver_sales_strict", "gold_fact_sales", "quality_snapshot"])
def test_sales_of_a_hot_customer_are_joined_by_several_tasks(spark, skewed_dir, small_splits, name):
    found = lazy(name, spark, skewed_dir)
    found.collect()
    assert "SortMergeJoin(skew=true) [customer_id" in plan(found, "simple")
