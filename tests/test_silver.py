"""Deduplication and validation rules of the silver layer."""

import datetime as dt
import random
import unicodedata

import pandas as pd
from pyspark.sql import functions as F

from lojastar.operators import silver as S
from lojastar.operators.dedup import keep_latest_per_key

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def brute_force_latest(rows, key, values):
    """Pick, per key, the latest landed row, then smallest values (nulls last), then source file."""
    best = {}

    def rank(r):
        landed, src = r["landed_at"], r["source_file"]
        return (-landed.timestamp(), *[(r[c] is None, r[c] if r[c] is not None else 0) for c in values], src)

    for r in rows:
        k = r[key]
        if k not in best or rank(r) < rank(best[k]):
            best[k] = r
    return sorted((tuple(r[c] for c in [key, *values]) for r in best.values()), key=repr)


def test_keep_latest_per_key_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        rows.append(
            {
                "k": rnd.choice([None, 1, 2, 3, 4, 5, 6, 7]),
                "a": rnd.choice([None, 1, 2, 3]),
                "b": rnd.choice([None, 10, 20]),
                "source_file": rnd.choice(["f1", "f2", "f3"]),
                "landed_at": T0 + dt.timedelta(days=rnd.choice([0, 1, 2])),
            }
        )
    df = spark.createDataFrame(pd.DataFrame(rows).astype({"k": "Int64", "a": "Int64", "b": "Int64"}))
    got = sorted((tuple(r) for r in keep_latest_per_key(df, "k", ["a", "b"]).select("k", "a", "b").collect()), key=repr)
    assert got == brute_force_latest(rows, "k", ["a", "b"])


def test_repartitioning_changes_no_survivor(spark, small_dir):
    from lojastar.sources.feeds import read_feed

    sales = read_feed(spark, small_dir, "sale_feed")
    a = S.dedup_sales(S.clean_sales(sales))
    b = S.dedup_sales(S.clean_sales(sales.repartition(13)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


SALE_DDL = (
    "sale_id bigint, customer_id bigint, product_id bigint, store_id bigint, quantity int, unit_price double, "
    "discount double, payment_method string, sale_timestamp string, source_file string, landed_at timestamp"
)


def parents(spark):
    customers = spark.createDataFrame([(1, True), (2, False)], "customer_id bigint, valid boolean")
    products = spark.createDataFrame([(10, True), (11, False)], "product_id bigint, valid boolean")
    stores = spark.createDataFrame([(100, True), (101, False)], "store_id bigint, valid boolean")
    return customers, products, stores


def test_each_rule_fires_and_the_first_failure_wins(spark):
    # made-up sales, one per rule, for the test
    ok = dict(c=1, p=10, s=100, q=2, u=10.0, d=0.0, t="2025-01-01 10:00:00")
    cases = [
        (None, ok, "INVALID_SALE_ID"),
        (2, {**ok, "c": None, "q": 0}, "INVALID_CUSTOMER_ID"),
        (3, {**ok, "c": 2}, "CUSTOMER_NOT_FOUND"),
        (4, {**ok, "c": 99, "p": None}, "CUSTOMER_NOT_FOUND"),
        (5, {**ok, "p": None}, "INVALID_PRODUCT_ID"),
        (6, {**ok, "p": 11}, "PRODUCT_NOT_FOUND"),
        (7, {**ok, "s": None}, "INVALID_STORE_ID"),
        (8, {**ok, "s": 101}, "STORE_NOT_FOUND"),
        (9, {**ok, "q": -1, "u": -5.0}, "INVALID_QUANTITY"),
        (10, {**ok, "q": None}, "INVALID_QUANTITY"),
        (11, {**ok, "u": float("nan")}, "INVALID_UNIT_PRICE"),
        (12, {**ok, "u": 0.0}, "INVALID_UNIT_PRICE"),
        (13, {**ok, "d": -0.01}, "INVALID_DISCOUNT"),
        (14, {**ok, "d": None}, "INVALID_DISCOUNT"),
        (15, {**ok, "t": "31/12/2025 10:00"}, "INVALID_TIMESTAMP"),
        (16, {**ok, "d": 1000.0}, None),
        (17, ok, None),
    ]
    rows = [(i, v["c"], v["p"], v["s"], v["q"], v["u"], v["d"], "Pix", v["t"], "f", T0) for i, v, _ in cases]
    feed = spark.createDataFrame(rows, SALE_DDL)
    got = {r.sale_id: r.validation_error for r in S.label_sales(feed, *parents(spark)).collect()}
    assert got == {i: code for i, _, code in cases}


def test_strict_rules_add_discount_cap_and_exact_payment_methods(spark):
    base = (1, 10, 100, 2, 10.0, 0.0)
    methods = {
        1: ("Pix", None),
        2: (" Pix", None),
        3: ("PIX", "INVALID_PAYMENT_METHOD"),
        4: ("Cartao de Credito", "INVALID_PAYMENT_METHOD"),
        5: (unicodedata.normalize("NFD", "Cartão de Crédito"), "INVALID_PAYMENT_METHOD"),  # decomposed accents
        6: ("Cartão de Crédito", None),
        7: ("", "INVALID_PAYMENT_METHOD"),
        8: (None, "INVALID_PAYMENT_METHOD"),
    }
    rows = [(i, *base, m, "2025-01-01 10:00:00", "f", T0) for i, (m, _) in methods.items()]
    rows.append((9, 1, 10, 100, 2, 10.0, 20.01, "Pix", "2025-01-01 10:00:00", "f", T0))
    rows.append((10, None, 10, 100, 2, 10.0, 20.01, "PIX", "2025-01-01 10:00:00", "f", T0))
    feed = spark.createDataFrame(rows, SALE_DDL)
    got = {r.sale_id: r.validation_error for r in S.label_sales(feed, *parents(spark), strict=True).collect()}
    expected = {i: code for i, (_, code) in methods.items()}
    expected[9] = "DISCOUNT_EXCEEDS_GROSS"
    expected[10] = "INVALID_CUSTOMER_ID"
    assert got == expected


def test_null_state_or_region_goes_to_quarantine_not_nowhere(spark):
    # made-up stores with broken state and region values for the test
    stores = spark.createDataFrame(
        [
            (1, "Loja A", "Cidade", "SP", "Sudeste"),
            (2, "Loja B", "Cidade", None, "Sul"),
            (3, "Loja C", "Cidade", "RJ", None),
            (4, "Loja D", "Cidade", " rj", "Sudeste"),
            (5, "  ", "Cidade", "MG", "Sudeste"),
            (6, "Loja F", "Cidade", "MG", "sudeste"),
            (7, "Loja G", "Cidade", "MG", "Centro Oeste"),
        ],
        "store_id bigint, store_name string, city string, state string, region string",
    ).withColumn("source_file", F.lit("f")).withColumn("landed_at", F.lit(T0))
    got = {r.store_id: r.valid for r in S.silver_stores(stores).collect()}
    assert got == {1: True, 2: False, 3: False, 4: True, 5: False, 6: False, 7: False}


def test_layer_laws_hold(spark, small_dir, odd_dir):
    from lojastar import jobs

    for d in (small_dir, odd_dir):
        sales = jobs.silver_sales(spark, d)
        feed = spark.read.parquet(f"{d}/sale_feed.parquet")
        distinct_ids = feed.select("sale_id").distinct().count()
        assert sales.count() == distinct_ids
        fact = jobs.gold_fact_sales(spark, d)
        assert fact.count() == sales.filter("validation_error IS NULL").count()
        assert fact.select("sale_id").distinct().count() == fact.count()
        total = fact.agg(F.sum("net_amount")).first()[0]
        for mart, col in (
            (jobs.gold_sales_daily, "revenue"),
            (jobs.gold_product_performance, "revenue"),
            (jobs.gold_store_performance, "revenue"),
            (jobs.gold_customer_360, "total_spent"),
        ):
            assert mart(spark, d).agg(F.sum(col)).first()[0] == total
        reconcile = jobs.reconcile_layers(spark, d).first()
        assert reconcile.bronze_balanced and reconcile.gold_matches
