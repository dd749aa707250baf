"""Replacing stored tables: readers keep the old rows until the new ones are complete."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from lojastar.operators import quality as Q
from lojastar.sources.lake import Lakehouse


def breaking_off(rows):
    """``rows`` and one more that can't be computed, so that a write fails halfway."""
    bad = F.raise_error(F.lit("made up for the test"))
    return rows.union(rows.sparkSession.range(1).select(*(bad.cast(f.dataType) for f in rows.schema.fields)))


def test_a_broken_write_leaves_the_old_rows_and_the_next_one_clears_up(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path))
    assert not lake.exists("gold", "t")
    for k in range(4):  # both sides of the table are replaced twice
        rows = spark.range(k, k + 5)
        with pytest.raises(PySparkException):
            lake.overwrite(breaking_off(rows), "gold", "t")
        assert lake.exists("gold", "t") == (k > 0)
        if k:
            assert sorted(r.id for r in lake.read("gold", "t").collect()) == list(range(k - 1, k + 4))
        before = lake.read("gold", "t") if k else None
        assert sorted(r.id for r in lake.overwrite(rows, "gold", "t").collect()) == list(range(k, k + 5))
        assert before is None or before.count() == 5
    # another session only knows the folder
    assert Lakehouse(spark, str(tmp_path)).read("gold", "t").count() == 5


def test_a_table_can_be_rewritten_from_itself_and_appended_to(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path))
    lake.append(spark.range(10), "silver", "t")
    lake.overwrite(lake.read("silver", "t").where("id % 2 = 0"), "silver", "t")
    assert sorted(r.id for r in lake.append(spark.range(1), "silver", "t").collect()) == [0, 0, 2, 4, 6, 8]
    empty = lake.create_if_absent("silver", "e", spark.range(1).schema)
    assert empty.count() == 0 and lake.create_if_absent("silver", "t", empty.schema).count() == 6


def test_tables_that_lie_directly_in_their_folder_are_read(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path))
    spark.range(3).write.parquet(lake.path("bronze", "t"))
    assert lake.read("bronze", "t").count() == 3
    assert lake.overwrite(spark.range(4), "bronze", "t").count() == lake.read("bronze", "t").count() == 4


def rows_scanned(df):
    """Rows that the scans below ``df`` hand on, after running it."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(k).metrics().apply("numOutputRows").value() for k in range(leaves.size()))


def test_a_lookup_reads_a_small_part_of_the_table(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path))
    # every file holds ids from the whole range, in no order
    rows = spark.range(0, 800_000).select((F.col("id") * 7919 % 800_000).alias("sale_id"), F.rand(1).alias("x")).repartition(8)
    plain, sorted_ = lake.overwrite(rows, "silver", "plain"), lake.overwrite(rows, "silver", "sales", lookup_key="sale_id")
    assert rows_scanned(plain.where("sale_id = 123456")) == 800_000
    assert rows_scanned(sorted_.where("sale_id = 123456")) <= 40_000
    assert rows_scanned(sorted_.where("sale_id between 1000 and 1100")) <= 250_000
    assert sorted_.where("sale_id = 123456").count() == 1 and sorted_.exceptAll(plain).isEmpty()


def test_gold_census_counts_rows_and_revenue(spark):
    fact = spark.createDataFrame([(1, "1.50"), (2, None)], "sale_id long, net_amount string").withColumn("net_amount", F.col("net_amount").cast("decimal(18,2)"))
    found = {r.table_name: (r.row_count, r.revenue) for r in Q.gold_census({"fact_sales": fact, "dim_stores": fact, "sales_daily": fact.limit(0).withColumnRenamed("net_amount", "revenue")}).collect()}
    assert found["gold_dim_stores"] == (2, None)
    assert [float(found[f"gold_{t}"][1]) for t in ("fact_sales", "sales_daily")] == [1.5, 0.0]
