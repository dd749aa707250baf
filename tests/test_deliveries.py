"""Deliveries applied one by one, twice, or again after a crash end in the same tables.

All rows are made up for the tests.
"""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import DataFrameWriter

from lojastar import jobs
from lojastar.sources.feeds import EXPECTED_SCHEMAS, Feeds
from lojastar.sources.lake import Lakehouse
from lojastar.session import warehouse_root
from tests.compare import normalized
from tests.test_plans import plan


def at(day):
    return dt.datetime(2025, 1, day, 6, tzinfo=dt.timezone.utc)


def customer(key, day, email="a@x.test"):
    return (key, "Ana", email, "Recife", "PE", "2025-01-01 10:20:30", f"customers_{day}", at(day))


def sale(key, customer_id, day, sold_on, discount=0.0):
    return (key, customer_id, 1, 1, 2, 10.0, discount, "PIX", f"2025-01-{sold_on:02d} 12:30:00", f"sales_{day}", at(day))


PRODUCT = (1, "Mesa", "Casa", "Marca", 4.0, 10.0, "2025-01-01", "products_1", at(1))
STORE = (1, "Centro", "Recife", "PE", "Nordeste", "stores_1", at(1))


def feeds(spark, customers, products, stores, sales):
    rows = {"customer_feed": customers, "product_feed": products, "store_feed": stores, "sale_feed": sales}
    return Feeds(*(spark.createDataFrame(r, EXPECTED_SCHEMAS[name]) for name, r in rows.items()))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="deliveries-test-")


def same(a, b):
    return normalized(map(tuple, a.collect())) == normalized(map(tuple, b.collect()))


def stop_at_write(monkeypatch, number):
    """Let the given Parquet write fail, counted from now on."""
    write, done = DataFrameWriter.parquet, []

    def failing(self, *args, **kwargs):
        done.append(args)
        if len(done) == number:
            raise ConnectionError("made up for the test")
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing)


def test_a_second_relational_load_adds_nothing(spark, work):
    folder = os.path.join(work, f"feeds-{os.path.basename(work)}")
    loaded = feeds(spark, [customer(1, 1)], [PRODUCT], [STORE], [sale(1, 1, 1, 1, discount=None)])
    for name, frame in zip(EXPECTED_SCHEMAS, (loaded.customers, loaded.products, loaded.stores, loaded.sales), strict=True):
        frame.write.parquet(f"{folder}/{name}.parquet")
    for _ in range(2):
        assert jobs.relational_load_constrained(spark, folder).isEmpty()
    lake = Lakehouse(spark, glob.glob(f"{warehouse_root(spark).removeprefix('file:')}/{os.path.basename(folder)}-*")[0])
    tables = {name: lake.read("relational", name).collect() for name in ("customers", "products", "stores", "sales")}
    assert {name: len(rows) for name, rows in tables.items()} == dict.fromkeys(tables, 1)
    assert tables["customers"][0].created_at == dt.datetime(2025, 1, 1, 10, 20, 30)
    assert tables["sales"][0].discount is None


def test_the_wide_view_joins_each_parent_once(spark, small_dir):
    assert plan(jobs.sales_analytics_view(spark, small_dir), "simple").count("Join") == 3
