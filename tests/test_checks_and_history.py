"""Quality checks, relational loads, change history and approximations.

Each check is run on rows the test builds so that it both passes and fails,
and the approximate reports are held to their error bounds against exact
counts.
"""

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lojastar import jobs
from lojastar.operators import approx as X
from lojastar.operators import history as H
from lojastar.operators import quality as Q
from lojastar.sources import relational as REL
from lojastar.sources.feeds import EXPECTED_SCHEMAS, Feeds

T0 = dt.datetime(2025, 1, 1, 9, 0, 0)


def at(days):
    return T0 + dt.timedelta(days=days)


# --- quality -----------------------------------------------------------------


def test_schema_check_marks_missing_extra_and_mistyped(spark):
    actual = {
        "store_feed": T.StructType(
            [
                T.StructField("store_id", T.StringType()),
                T.StructField("store_name", T.StringType()),
                T.StructField("Region", T.StringType()),
                T.StructField("source_file", T.StringType()),
                T.StructField("landed_at", T.TimestampType()),
            ]
        )
    }
    rows = Q.schema_check(spark, actual, {"store_feed": EXPECTED_SCHEMAS["store_feed"]}).collect()
    status = {r.column_name: r.status for r in rows}
    assert status == {
        "store_id": "mistyped",
        "store_name": "ok",
        "city": "missing",
        "state": "missing",
        "region": "missing",
        "source_file": "ok",
        "landed_at": "ok",
        "Region": "extra",
    }


def test_feed_schema_check_reports_the_renamed_product_column(spark, small_dir):
    rows = jobs.feed_schema_check(spark, small_dir).filter("status <> 'ok'").collect()
    assert [(r.feed, r.column_name, r.status) for r in rows] == [("product_feed", "created_ad", "extra")]


def snapshot_rows(spark, rows):
    return spark.createDataFrame(rows, Q.QUALITY_HISTORY_SCHEMA)


def test_quality_alerts_fire_on_rate_duplicates_and_empty_gold(spark):
    history = snapshot_rows(
        spark,
        [
            (at(0), 0, 0, 0, 0, None, 0),
            (at(1), 100, 90, 10, 90, 10.0, 0),
            (at(2), 100, 99, 1, 99, 1.0, 2),
        ],
    )
    got = {r.checked_at: (r.rate_alert, r.duplicate_alert, r.empty_gold_alert) for r in Q.quality_alerts(history, 5.0).collect()}
    assert got == {at(0): (False, False, True), at(1): (True, False, False), at(2): (False, True, False)}
    with pytest.raises(ValueError):
        Q.quality_alerts(history, None)


def test_duplicate_counts_count_keys_not_surplus_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,), (3,)], "sale_id bigint")
    assert Q.duplicated_key_count(df, "sale_id").first().duplicated_keys == 2
    got = {r.sale_id: r.occurrences for r in Q.duplicate_keys(df, "sale_id").collect()}
    assert got == {1: 3, None: 2}


def test_snapshot_rate_is_null_without_rows_and_four_places_otherwise(spark):
    empty_sales = spark.createDataFrame([], "sale_id bigint, validation_error string")
    empty_fact = spark.createDataFrame([], "sale_id bigint")
    row = Q.quality_snapshot(empty_sales, empty_sales, empty_fact, at(0)).first()
    assert row.rejection_rate is None and row.gold_sales == 0
    labelled = spark.createDataFrame([(i, "X" if i < 1 else None) for i in range(3)], "sale_id bigint, validation_error string")
    row = Q.quality_snapshot(labelled, labelled, labelled.filter("validation_error IS NULL"), at(0)).first()
    assert row.rejection_rate == 33.3333 and row.silver_sales == 2 and row.quarantine_sales == 1


def test_freshness_age_is_truncated_and_signed(spark):
    fact = spark.createDataFrame([(dt.datetime(2025, 1, 1, 0, 0, 0, 900000),)], "sale_timestamp timestamp_ntz")
    row = Q.fact_freshness(fact, "2025-01-01 01:00:00", 1).first()
    assert (row.age_seconds, row.stale) == (3599, False)
    row = Q.fact_freshness(fact, "2024-12-31 23:59:59", 1).first()
    assert row.age_seconds == -1 and row.stale is False
    empty = spark.createDataFrame([], "sale_timestamp timestamp_ntz")
    row = Q.fact_freshness(empty, "2025-01-01 00:00:00", 1).first()
    assert row.latest_sale is None and row.stale is True


def test_rule_violations_count_nan_and_ignore_nulls(spark):
    products = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (float("nan"), 3.0), (None, 1.0)], "cost double, price double")
    sales = spark.createDataFrame(
        [(0, 1.0, 0.0), (1, float("nan"), -1.0), (None, None, None), (2, 0.0, float("nan"))],
        "quantity int, unit_price double, discount double",
    )
    got = {r.rule: r.violations for r in Q.rule_violations(products, sales).collect()}
    assert got == {"price_above_cost": 2, "positive_quantity": 1, "positive_unit_price": 2, "non_negative_discount": 2}


# --- relational ---------------------------------------------------------------


def tiny_feeds(spark, sale_customer=1, name="Ana"):
    # made-up customer, product, store and sale rows for the test
    audit = "source_file string, landed_at timestamp"
    customers = spark.createDataFrame(
        [(1, name, "a@example.test", "Recife", "PE", "2025-01-01", "c1", at(0))],
        f"customer_id bigint, name string, email string, city string, state string, created_at string, {audit}",
    )
    products = spark.createDataFrame(
        [(10, "Mesa", "Casa", "Marca", 10.0, 12.0, "2025-01-01 10:00:00", None, "p1", at(0))],
        "product_id bigint, product_name string, category string, brand string, cost double, price double, "
        f"created_at string, created_ad string, {audit}",
    )
    stores = spark.createDataFrame(
        [(100, "Loja", "Recife", "PE", "Nordeste", "s1", at(0))],
        f"store_id bigint, store_name string, city string, state string, region string, {audit}",
    )
    sales = spark.createDataFrame(
        [(1000, sale_customer, 10, 100, 1, 12.0, 0.0, "Pix", "2025-01-02 10:00:00", "v1", at(1))],
        "sale_id bigint, customer_id bigint, product_id bigint, store_id bigint, quantity int, unit_price double, "
        f"discount double, payment_method string, sale_timestamp string, {audit}",
    )
    return Feeds(customers, products, stores, sales)


def test_constrained_load_writes_parents_first_only_when_clean(spark):
    written = []
    violations = REL.constrained_load(tiny_feeds(spark), lambda table, rows: written.append((table, rows.count())))
    assert violations.count() == 0
    assert "Join" not in violations._jdf.queryExecution().toString()  # reading them does not check the feeds again
    assert written == [("customers", 1), ("products", 1), ("stores", 1), ("sales", 1)]

    written.clear()
    bad = tiny_feeds(spark, sale_customer=2, name="x" * 151)
    got = {(r.table_name, r.column_name, r.rule): r.violations for r in REL.constrained_load(bad, lambda t, r: written.append(t)).collect()}
    assert got == {("customers", "name", "max_length"): 1, ("sales", "customer_id", "foreign_key"): 1}
    assert written == []


def test_insert_new_keys_adds_each_new_key_once(spark, tmp_path):
    target = str(tmp_path / "customers")
    cols = "customer_id bigint, name string, source_file string, landed_at timestamp"
    # made-up customers for the test
    spark.createDataFrame([(1, "Ana", "f1", at(0))], cols).write.parquet(target)
    incoming = spark.createDataFrame(
        [(1, "Ana Maria", "f2", at(1)), (2, "Bia", "f3", at(2)), (2, "Beatriz", "f2", at(1)), (None, "?", "f2", at(1))], cols
    )
    added = REL.insert_new_keys(spark, target, incoming, "customer_id", ["name"])
    assert [(r.customer_id, r.name) for r in added.collect()] == [(2, "Beatriz")]
    again = REL.insert_new_keys(spark, target, incoming, "customer_id", ["name"])
    assert again.count() == 0
    assert sorted((r.customer_id, r.name) for r in spark.read.parquet(target).collect()) == [(1, "Ana"), (2, "Beatriz")]


# --- history --------------------------------------------------------------------


def test_customer_versions_start_only_on_changes(spark):
    # made-up customer deliveries for the test
    cols = "customer_id bigint, name string, email string, city string, state string, created_at string, source_file string, landed_at timestamp"
    rows = [
        (1, "Ana", "a@x.test", "Recife", "PE", "2025-01-01", "f1", at(0)),
        (1, "Ana ", "A@x.test ", "Recife", "pe", "2025-01-01", "f2", at(1)),  # same after cleaning
        (1, "Ana", "a@x.test", None, "PE", "2025-01-01", "f3", at(2)),
        (1, "Ana", "a@x.test", None, "PE", "2025-01-05", "f4", at(3)),  # only created_at changed
        (1, "Ana", "z@x.test", None, "PE", "2025-01-01", "f5", at(4)),
        (1, "Ana", "b@x.test", None, "PE", "2025-01-01", "f5", at(4)),  # same file: smallest email wins
        (None, "Nobody", None, None, None, None, "f1", at(0)),
    ]
    got = H.customer_versions(spark.createDataFrame(rows, cols)).orderBy("valid_from").collect()
    assert [(r.email, r.city, r.valid_from, r.valid_to, r.is_current) for r in got] == [
        ("a@x.test", "Recife", at(0), at(2), False),
        ("a@x.test", None, at(2), at(4), False),
        ("b@x.test", None, at(4), None, True),
    ]


def test_price_changes_follow_files_in_landing_order(spark):
    cols = (
        "product_id bigint, product_name string, category string, brand string, cost double, price double, "
        "created_at string, source_file string, landed_at timestamp"
    )
    rows = [
        (7, "M", "C", "B", 1.0, 10.0, None, "f1", at(0)),
        (7, "M", "C", "B", 1.0, 10.004, None, "f2", at(1)),  # rounds to the same cents
        (7, "M", "C", "B", 1.0, 11.5, None, "f3", at(2)),
        (7, "M", "C", "B", 1.0, None, None, "f4", at(3)),
        (7, "M", "C", "B", 1.0, 0.0, None, "f5", at(4)),
        (7, "M", "C", "B", 1.0, 3.0, None, "f6", at(5)),
    ]
    got = H.product_price_changes(spark.createDataFrame(rows, cols)).orderBy("changed_at").collect()
    assert [(r.changed_at, r.old_price, r.new_price, r.change_pct) for r in got] == [
        (at(2), Decimal("10.00"), Decimal("11.50"), Decimal("15.00")),
        (at(3), Decimal("11.50"), None, None),
        (at(4), None, Decimal("0.00"), None),
        (at(5), Decimal("0.00"), Decimal("3.00"), None),
    ]


# --- approximations ---------------------------------------------------------------


def test_distinct_estimates_stay_within_bounds(spark, small_dir):
    fact = jobs.gold_fact_sales(spark, small_dir)
    exact = {r.date_id: r.customers for r in jobs.gold_sales_daily(spark, small_dir).collect()}
    for r in X.approx_daily_customers(fact).collect():
        e = exact[r.date_id]
        assert abs(r.customers_estimate - e) <= (2 if e < 40 else 0.05 * e)


def test_quantiles_have_rank_within_one_percent(spark, small_dir):
    view = jobs._view(spark, small_dir, ("stores",))
    amounts = view.select("region", "net_amount").toPandas()
    for r in X.approx_ticket_quantiles(view).collect():
        values = amounts[amounts.region.eq(r.region) if r.region is not None else amounts.region.isna()].net_amount
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            # with repeated values a value covers the ranks below..at; that span must meet q*n +- 1 %
            below, at = int((values < v).sum()), int((values <= v).sum())
            assert v in set(values)
            assert below + 1 <= q * n + 0.01 * n and at >= q * n - 0.01 * n


def test_heavy_hitters_report_every_big_product_and_no_small_one(spark):
    # skewed made-up units: product 1 holds a third of all units
    rows = [(1, 5)] * 2000 + [(p, 1) for p in range(2, 3000) for _ in range(3)] + [(3001, 400)] * 3
    fact = spark.createDataFrame(pd.DataFrame(rows, columns=["product_id", "quantity"])).repartition(7)
    units = pd.DataFrame(rows, columns=["product_id", "quantity"]).groupby("product_id").quantity.sum()
    total = units.sum()
    got = {r.product_id: r.units_estimate for r in X.approx_top_products(fact, counters=200).collect()}
    must = set(units[units >= 0.01 * total].index)
    never = set(units[units < 0.005 * total].index)
    assert must <= set(got) and not (never & set(got))
    bound = total / 201 * 1.0001
    assert all(abs(got[p] - units[p]) <= bound for p in got)


def test_exact_sum_of_units_in_heavy_hitter_totals(spark):
    fact = spark.createDataFrame([(1, 3), (2, 4), (None, 5), (3, None)], "product_id bigint, quantity int")
    totals = X.heavy_hitters(fact, "product_id", "quantity", counters=10).filter("is_total").agg(F.sum("estimate")).first()[0]
    assert totals == 7.0


# --- tables and csv ----------------------------------------------------------------


def test_overwrite_keeps_or_replaces_the_schema(spark, tmp_path):
    from lojastar.sources.lake import Lakehouse, SchemaMismatch

    lake = Lakehouse(spark, str(tmp_path))
    lake.overwrite(spark.createDataFrame([(1, "a")], "k bigint, v string"), "silver", "t")
    with pytest.raises(SchemaMismatch):
        lake.overwrite(spark.createDataFrame([(1, 2)], "k bigint, v int"), "silver", "t", keep_schema=True)
    with pytest.raises(SchemaMismatch):
        lake.overwrite(spark.createDataFrame([(1,)], "k bigint"), "silver", "t", required=["k", "v"])
    assert lake.overwrite(spark.createDataFrame([(2, "b")], "k bigint, v string"), "silver", "t", keep_schema=True).count() == 1
    assert lake.overwrite(spark.createDataFrame([(3, 4)], "k bigint, v int"), "silver", "t").schema["v"].dataType == T.IntegerType()
    lake.create_if_absent("monitoring", "h", Q.QUALITY_HISTORY_SCHEMA)
    lake.create_if_absent("monitoring", "h", Q.QUALITY_HISTORY_SCHEMA)
    lake.append(snapshot_rows(spark, [(at(0), 1, 1, 0, 1, 0.0, 0)]), "monitoring", "h")
    assert lake.read("monitoring", "h").count() == 1


def test_csv_scan_reads_typed_or_inferred(spark, tmp_path):
    from lojastar.sources.csv import csv_scan

    path = tmp_path / "stores.csv"
    # made-up store rows for the test
    path.write_text('store_id,store_name,city\n1,"Loja ""Centro""",Recife\n2,"",\\N\n', encoding="utf-8")
    inferred = csv_scan(spark, str(path))
    assert dict(inferred.dtypes)["store_id"] == "int"
    typed = csv_scan(spark, str(path), T.StructType([T.StructField(c, T.StringType()) for c in ("store_id", "store_name", "city")]))
    rows = sorted(typed.collect())
    assert rows[0].store_name == 'Loja "Centro"' and rows[1].store_name == "" and rows[1].city is None
