"""Physical plans: pushdown, pruning, partial limits and no Python in the hot path."""

import contextlib
import inspect
import io

import pytest

from lojastar import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow")
# jobs whose defining operator is a Python summary by design
PYTHON_BY_DESIGN = {"approx_top_products"}


def plan(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def batch_jobs():
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "feeds_dir"]
        and name not in {"bronze_batch_load", "relational_load_constrained", "feed_schema_check"}
    )


def lazy(name, spark, feeds_dir):
    """The job's result before it is published, so its whole plan is visible."""
    fn = getattr(jobs, name)
    if "publish" in inspect.signature(fn).parameters:
        return fn(spark, feeds_dir, publish=False)
    return fn(spark, feeds_dir)


@pytest.mark.parametrize("name", batch_jobs())
def test_no_python_evaluation_in_batch_jobs(spark, small_dir, name):
    text = plan(lazy(name, spark, small_dir), "simple")
    found = [n for n in PYTHON_NODES if n in text]
    assert (not found) or name in PYTHON_BY_DESIGN, found


def test_id_range_filter_reaches_the_scan(spark, small_dir):
    text = plan(jobs.sales_by_id_range(spark, small_dir, lo=10, hi=20))
    assert "PushedFilters: [IsNotNull(sale_id), GreaterThanOrEqual(sale_id,10), LessThanOrEqual(sale_id,20)]" in text


def test_single_sale_lookup_reads_only_that_sale(spark, small_dir):
    text = plan(jobs.sale_lookup(spark, small_dir, sale_id=42))
    assert "EqualTo(sale_id,42)" in text


def test_duplicate_keys_scan_reads_one_column(spark, small_dir):
    text = plan(jobs.duplicate_sale_keys(spark, small_dir))
    assert "ReadSchema: struct<sale_id:bigint>" in text


def test_dedup_limits_each_key_before_the_shuffle(spark, small_dir):
    text = plan(jobs.silver_sales(spark, small_dir, publish=False), "simple")
    partial = text.index("WindowGroupLimit [sale_id")
    assert "Partial" in text[partial : text.index("\n", partial)] or "row_number(), 1, Partial" in text
    assert "row_number(), 1, Final" in text


def test_top_k_does_not_sort_everything(spark, small_dir):
    text = plan(jobs.top_products(spark, small_dir), "simple")
    assert "TakeOrderedAndProject" in text


def test_region_report_joins_only_the_store_dimension(spark, small_dir):
    text = plan(jobs.region_summary(spark, small_dir), "simple")
    assert "store_feed.parquet" in text and "customer_feed.parquet" in text  # customers are still probed in silver
    assert text.count("customer_feed.parquet") == 1


def test_top_k_per_state_limits_candidates_before_the_shuffle(spark, small_dir):
    text = plan(jobs.top_customers_per_state(spark, small_dir), "simple")
    assert "WindowGroupLimit [state" in text and "row_number(), 5, Partial" in text
