"""Ready-to-run jobs over a directory of landed feeds.

Every function takes a SparkSession and the directory holding the four feed
tables (``customer_feed``, ``product_feed``, ``store_feed``, ``sale_feed`` as
Parquet) and returns a DataFrame; no data rows are collected to the driver.
Parameters that a report needs have defaults and can be passed by keyword.

The silver and gold frames are rebuilt from the feeds inside each job, as a
full refresh would. Reports on sales also take a :class:`Lakehouse` in place of
the directory and then read the gold tables stored there. Jobs that build a table (the silver entities with their
quarantines, the gold dimensions, fact and marts, the quality snapshot) also
publish it below the session's warehouse root (``lojastar.warehouse.dir``,
else ``spark.sql.warehouse.dir``) and return the table as written; pass
``publish=False`` for the lazy frame. :mod:`lojastar.plans.refresh` writes
all layers from landing files in one run.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lojastar.operators import analytics as A
from lojastar.operators import approx as X
from lojastar.operators import customers as CU
from lojastar.operators import gold as G
from lojastar.operators import history as H
from lojastar.operators import planning as PL
from lojastar.operators import quality as Q
from lojastar.operators import silver as S
from lojastar.operators import stores as ST
from lojastar.plans import refresh as R
from lojastar.plans import restatement
from lojastar.session import fresh_dir, warehouse_root
from lojastar.sources import relational as REL
from lojastar.sources.feeds import EXPECTED_SCHEMAS, FEED_NAMES, Feeds, read_feed
from lojastar.sources.lake import Lakehouse, SchemaMismatch


def _silver(spark: SparkSession, feeds_dir: str) -> S.Silver:
    return S.Silver(Feeds.load(spark, feeds_dir))


def _gold(spark: SparkSession, feeds_dir: str | Lakehouse) -> G.Gold | G.StoredGold:
    if isinstance(feeds_dir, Lakehouse):
        return G.StoredGold(feeds_dir)
    return G.Gold(_silver(spark, feeds_dir))


def _view(spark: SparkSession, feeds_dir: str | Lakehouse, dimensions: Sequence[str] = A.ALL_DIMENSIONS) -> DataFrame:
    return A.sales_view(_gold(spark, feeds_dir), dimensions)


# --- bronze ------------------------------------------------------------------


def _lake(spark: SparkSession, feeds_dir: str) -> Lakehouse:
    """The layered tables of one feed directory, below the session's warehouse root.

    Their folder is named ``lojastar.warehouse.name`` if that is set, else after the last part of the
    feeds' path and a checksum of the whole, so that equally named folders keep apart.
    """
    path = feeds_dir.rstrip("/")
    default = f"{path.split('/')[-1] or 'feeds'}-{zlib.crc32(path.encode()):08x}"
    return Lakehouse(spark, f"{warehouse_root(spark)}/{spark.conf.get('lojastar.warehouse.name', default)}")


def bronze_batch_load(spark: SparkSession, feeds_dir: str, feed: str = "sale_feed", file_format: str = "parquet") -> DataFrame:
    """Replace every feed's bronze table with the feed as delivered, in Parquet or CSV; return one of them.

    A column missing from any feed stops the load before the first write.
    """
    for name in FEED_NAMES:
        missing = set(EXPECTED_SCHEMAS[name].names) - set(R.open_feed(spark, feeds_dir, name, file_format).columns)
        if missing:
            raise SchemaMismatch(f"{name} lacks columns {sorted(missing)}")
    lake = _lake(spark, feeds_dir)
    state = f"{lake.root}/_state"
    tables = {f: R.bronze_batch_load(spark, feeds_dir, lake, state, f, file_format) for f in FEED_NAMES}
    return tables[feed]


def bronze_feed_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows per feed and delivery file, to check each ingest."""
    return Q.bronze_feed_counts({n: read_feed(spark, feeds_dir, n) for n in FEED_NAMES})


def feed_schema_check(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each feed's columns against the expected landing schema."""
    actual = {n: read_feed(spark, feeds_dir, n).schema for n in FEED_NAMES}
    return Q.schema_check(spark, actual, EXPECTED_SCHEMAS)


# --- silver ------------------------------------------------------------------


def _publish(spark: SparkSession, feeds_dir: str, layer: str, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Replace each named table of ``layer`` with its frame and return the tables as written.

    A frame feeding several tables is persisted once, so its lineage is not
    recomputed for each write.
    """
    lake = _lake(spark, feeds_dir)
    return {name: lake.overwrite(df, layer, name, keep_schema=True) for name, df in frames.items()}


def _publish_split(
    spark: SparkSession, feeds_dir: str, labelled: DataFrame, name: str, is_valid, flag: str | None
) -> DataFrame:
    """Write the valid rows to ``silver.<name>`` and the rest to ``silver.<name>_quarantine``."""
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    valid = labelled.filter(is_valid)
    rejected = labelled.filter(~is_valid)
    if flag is not None:
        valid, rejected = valid.drop(flag), rejected.drop(flag)
    else:
        valid = valid.drop("validation_error")
    tables = _publish(spark, feeds_dir, "silver", {name: valid, f"{name}_quarantine": rejected})
    labelled.unpersist()
    if flag is not None:
        return tables[name].withColumn(flag, F.lit(True)).unionByName(tables[f"{name}_quarantine"].withColumn(flag, F.lit(False)))
    return tables[name].withColumn("validation_error", F.lit(None).cast("string")).unionByName(tables[f"{name}_quarantine"])


def silver_customers(spark: SparkSession, feeds_dir: str, publish: bool = True) -> DataFrame:
    """Cleaned, deduplicated customers with their silver/quarantine side.

    Publishes ``silver.customers`` and ``silver.customers_quarantine``.
    """
    rows = _silver(spark, feeds_dir).customers.select(*S.CUSTOMER_COLUMNS, "valid")
    return _publish_split(spark, feeds_dir, rows, "customers", F.col("valid"), "valid") if publish else rows


def silver_products(spark: SparkSession, feeds_dir: str, publish: bool = True) -> DataFrame:
    """Cleaned, deduplicated products; publishes ``silver.products`` and its quarantine."""
    rows = _silver(spark, feeds_dir).products.select(*S.PRODUCT_COLUMNS, "valid")
    return _publish_split(spark, feeds_dir, rows, "products", F.col("valid"), "valid") if publish else rows


def silver_stores(spark: SparkSession, feeds_dir: str, publish: bool = True) -> DataFrame:
    """Cleaned, deduplicated stores; publishes ``silver.stores`` and its quarantine."""
    rows = _silver(spark, feeds_dir).stores.select(*S.STORE_COLUMNS, "valid")
    return _publish_split(spark, feeds_dir, rows, "stores", F.col("valid"), "valid") if publish else rows


def silver_sales(spark: SparkSession, feeds_dir: str, publish: bool = True) -> DataFrame:
    """Surviving sales, each with the first rule it breaks (null when valid).

    Publishes the parents first, then ``silver.sales`` (without the label) and
    ``silver.sales_quarantine``, checked against the parents as written.
    """
    if not publish:
        return _silver(spark, feeds_dir).sales().select(*S.SALE_COLUMNS, "validation_error")
    parents = [build(spark, feeds_dir) for build in (silver_customers, silver_products, silver_stores)]
    rows = S.label_sales(read_feed(spark, feeds_dir, "sale_feed"), *parents).select(*S.SALE_COLUMNS, "validation_error")
    return _publish_split(spark, feeds_dir, rows, "sales", F.col("validation_error").isNull(), None)


def silver_sales_strict(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales labelled under the strict rules (discount cap, payment methods)."""
    return _silver(spark, feeds_dir).sales(strict=True).select(*S.SALE_COLUMNS, "validation_error")


def silver_census(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows of each silver table and its quarantine."""
    s = _silver(spark, feeds_dir)
    sales = s.sales()
    items = [
        ("customers", s.customers.filter("valid")),
        ("customers_quarantine", s.customers.filter("not valid")),
        ("products", s.products.filter("valid")),
        ("products_quarantine", s.products.filter("not valid")),
        ("stores", s.stores.filter("valid")),
        ("stores_quarantine", s.stores.filter("not valid")),
        ("sales", sales.filter(F.col("validation_error").isNull())),
        ("sales_quarantine", sales.filter(F.col("validation_error").isNotNull())),
    ]
    return Q.labelled_counts("table_name", "row_count", items)


# --- gold --------------------------------------------------------------------


def _gold_table(spark: SparkSession, feeds_dir: str, name: str, df: DataFrame, publish: bool) -> DataFrame:
    return _publish(spark, feeds_dir, "gold", {name: df})[name] if publish else df


def gold_dim_customers(spark: SparkSession, feeds_dir: str, publish: bool = True) -> DataFrame:
    """The customer dimension; publishes ``gold.dim_customers``."""
    return _gold_table(spark, feeds_dir, "dim_customers", _gold(spark, feeds_dir).dim_customers(), publish)


def gold_dim_products(spark: SparkSession, feeds_dir: str, publish: bool = True) -> DataFrame:
    """The product dimension; publishes ``gold.dim_products``."""
    return _gold_table(spark, feeds_dir, "dim_products", _gold(spark, feeds_dir).dim_products(), publish)


def gold_dim_stores(spark: SparkSession, feeds_dir: str, publish: bool = True) -> DataFrame:
    """The store dimension; publishes ``gold.dim_stores``."""
    return _gold_table(spark, feeds_dir, "dim_stores", _gold(spark, feeds_dir).dim_stores(), publish)


def gold_dim_date(spark: SparkSession, feeds_dir: str, publish: bool = True) -> DataFrame:
    """The date dimension of days with sales; publishes ``gold.dim_date``."""
    return _gold_table(spark, feeds_dir, "dim_date", _gold(spark, feeds_dir).dim_date(), publish)


def gold_fact_sales(spark: SparkSession, feeds_dir: str, publish: bool = True) -> DataFrame:
    """The sales fact; publishes ``gold.fact_sales``."""
    return _gold_table(spark, feeds_dir, "fact_sales", _gold(spark, feeds_dir).fact, publish)


def gold_sales_daily(spark: SparkSession, feeds_dir: str, publish: bool = True) -> DataFrame:
    """Daily mart; publishes ``gold.sales_daily``."""
    return _gold_table(spark, feeds_dir, "sales_daily", G.sales_daily(_gold(spark, feeds_dir).fact), publish)


def gold_product_performance(spark: SparkSession, feeds_dir: str, publish: bool = True) -> DataFrame:
    """Product mart; publishes ``gold.product_performance``."""
    mart = G.product_performance(_gold(spark, feeds_dir).fact)
    return _gold_table(spark, feeds_dir, "product_performance", mart, publish)


def gold_store_performance(spark: SparkSession, feeds_dir: str, publish: bool = True) -> DataFrame:
    """Store mart; publishes ``gold.store_performance``."""
    mart = G.store_performance(_gold(spark, feeds_dir).fact)
    return _gold_table(spark, feeds_dir, "store_performance", mart, publish)


def gold_customer_360(spark: SparkSession, feeds_dir: str, publish: bool = True) -> DataFrame:
    """Customer mart; publishes ``gold.customer_360``."""
    return _gold_table(spark, feeds_dir, "customer_360", G.customer_360(_gold(spark, feeds_dir).fact), publish)


def sales_analytics_view(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The wide sales view, also published as the temporary view ``sales_analytics``."""
    view = _view(spark, feeds_dir)
    view.createOrReplaceTempView("sales_analytics")
    return spark.table("sales_analytics")


# --- dashboard -------------------------------------------------------------


def dashboard_kpis(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return A.dashboard_kpis(_view(spark, feeds_dir, ()))


def dashboard_slice(
    spark: SparkSession,
    feeds_dir: str,
    first_date: str | None = None,
    last_date: str | None = None,
    regions: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Headline figures restricted to a period, store regions and categories; None means all."""
    dims = [d for d, used in (("stores", regions is not None), ("products", categories is not None)) if used]
    return A.dashboard_slice(_view(spark, feeds_dir, dims), first_date, last_date, regions, categories)


def dashboard_report(
    spark: SparkSession,
    feeds_dir: str | Lakehouse,
    first_date: str | None = None,
    last_date: str | None = None,
    regions: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    k: int = 10,
) -> DataFrame:
    """The whole dashboard, every panel under the same filters.

    Given feeds, the layers are first written to a new warehouse below the
    checkpoint root. All layers and the wide view can then be queried by name.
    """
    lake = feeds_dir
    if not isinstance(lake, Lakehouse):
        lake = Lakehouse(spark, fresh_dir(spark, "dashboard"))
        bronze = {f: R.bronze_batch_load(spark, feeds_dir, lake, f"{lake.root}/_state", f) for f in FEED_NAMES}
        R.refresh_from_bronze(lake, bronze, F.current_timestamp())
    R.publish_tables(lake)
    return A.dashboard_report(A.slice_view(spark.table("sales_analytics"), first_date, last_date, regions, categories), k)


def revenue_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return A.revenue_trend(_view(spark, feeds_dir, ()))


def region_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return A.region_summary(_view(spark, feeds_dir, ("stores",)))


def category_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return A.category_summary(_view(spark, feeds_dir, ("products",)))


def top_products(spark: SparkSession, feeds_dir: str, k: int = 10) -> DataFrame:
    return A.top_products(_view(spark, feeds_dir, ("products",)), k)


def top_stores(spark: SparkSession, feeds_dir: str, k: int = 10) -> DataFrame:
    return A.top_stores(_view(spark, feeds_dir, ("stores",)), k)


def payment_share(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return A.payment_share(_view(spark, feeds_dir, ()))


def sales_totals(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return A.sales_totals(_gold(spark, feeds_dir).fact)


def revenue_by_region(spark: SparkSession, feeds_dir: str) -> DataFrame:
    g = _gold(spark, feeds_dir)
    return A.revenue_by_region(g.fact, g.dim_stores())


def top_product_names(spark: SparkSession, feeds_dir: str, k: int = 10) -> DataFrame:
    g = _gold(spark, feeds_dir)
    return A.top_product_names(g.fact, g.dim_products(), k)


def monthly_region_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return A.monthly_region_category(_view(spark, feeds_dir, ("stores", "products")))


def store_rank_in_region(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return A.store_rank_in_region(_view(spark, feeds_dir, ("stores",)))


def monthly_revenue_growth(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return A.monthly_revenue_growth(_view(spark, feeds_dir, ("stores",)))


def running_store_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return A.running_store_revenue(_gold(spark, feeds_dir).fact)


def hourly_weekday_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return A.hourly_weekday_profile(_gold(spark, feeds_dir).fact)


def brand_margin(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return A.brand_margin(_view(spark, feeds_dir, ("products",)))


def loss_making_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return A.loss_making_sales(_gold(spark, feeds_dir).fact)


def customer_state_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return A.customer_state_summary(_view(spark, feeds_dir, ("customers",)))


def discount_by_payment(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return A.discount_by_payment(_gold(spark, feeds_dir).fact)


def customer_cohort_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return A.customer_cohort_revenue(_gold(spark, feeds_dir).fact)


def top_customers_per_state(spark: SparkSession, feeds_dir: str, k: int = 5) -> DataFrame:
    return A.top_customers_per_state(_view(spark, feeds_dir, ("customers",)), k)


def monthly_repeat_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Buyers per month split into first-time and returning, with the repeat rate."""
    return A.monthly_repeat_customers(_gold(spark, feeds_dir).fact)


def discount_depth_by_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales and discount per category and whole-percent discount depth."""
    return A.discount_depth_by_category(_view(spark, feeds_dir, ("products",)))


def store_revenue_vs_target(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Weekly revenue of each store against its target."""
    return ST.revenue_vs_target(_gold(spark, feeds_dir).fact, read_feed(spark, feeds_dir, "store_target_feed"))


def store_revenue_anomalies(spark: SparkSession, feeds_dir: str | Lakehouse, deviations: float = 3) -> DataFrame:
    """Days on which a store's revenue is far from its own last four weeks."""
    return ST.revenue_anomalies(_gold(spark, feeds_dir).fact, deviations)


def sales_at_day_cost(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each sale's profit at the product cost valid on its day."""
    return G.sales_at_day_cost(_gold(spark, feeds_dir).fact, read_feed(spark, feeds_dir, "product_cost_feed"))


def month_close_restatement(spark: SparkSession, feeds_dir: str, close_day: int = 6) -> DataFrame:
    """Revenue and profit of each month as known at its closing and today."""
    return restatement.month_close_restatement(Feeds.load(spark, feeds_dir), close_day)


def profit_change_drivers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each month's change in profit per category by volume, price, cost and range of products."""
    g = _gold(spark, feeds_dir)
    return PL.profit_change_drivers(G.with_day_cost(g.fact, read_feed(spark, feeds_dir, "product_cost_feed")), g.dim_products())


def product_demand_forecast(spark: SparkSession, feeds_dir: str | Lakehouse, as_of: str | None = None) -> DataFrame:
    """Units of each product expected in the next four weeks, with a safe stock."""
    return PL.demand_forecast(_gold(spark, feeds_dir).fact, as_of)


def customer_rfm_scores(spark: SparkSession, feeds_dir: str | Lakehouse, as_of: str | None = None) -> DataFrame:
    """Recency, frequency and money scores of each buying customer."""
    return CU.rfm_scores(_gold(spark, feeds_dir).fact, as_of)


def also_bought_products(spark: SparkSession, feeds_dir: str | Lakehouse, k: int = 10) -> DataFrame:
    """For each product, the products that most of its buyers also bought."""
    return CU.also_bought(_gold(spark, feeds_dir).fact, k)


def customer_identity_groups(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers registered under several ids, grouped into persons."""
    return CU.identity_groups(_silver(spark, feeds_dir).customers.filter("valid"))


# --- quality -----------------------------------------------------------------


def monthly_rejection_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Surviving sales per sale month and the share that went to quarantine."""
    return Q.monthly_rejection_trend(_silver(spark, feeds_dir).sales())


def validation_totals(spark: SparkSession, feeds_dir: str) -> DataFrame:
    s = _silver(spark, feeds_dir)
    return Q.validation_totals(s.feeds.sales, s.sales())


def rejection_rate(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Q.rejection_rate(_silver(spark, feeds_dir).sales())


def quality_snapshot(spark: SparkSession, feeds_dir: str, checked_at=None, publish: bool = True) -> DataFrame:
    """One monitoring row; ``checked_at`` defaults to the current instant.

    Appends the row to ``monitoring.pipeline_quality``, creating it if absent.
    """
    g = _gold(spark, feeds_dir)
    stamp = F.current_timestamp() if checked_at is None else checked_at
    snapshot = Q.quality_snapshot(g.silver.feeds.sales, g.silver.sales(), g.fact, stamp)
    return R.record_snapshot(_lake(spark, feeds_dir), snapshot) if publish else snapshot


def reconcile_layers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    g = _gold(spark, feeds_dir)
    return Q.reconcile_layers(g.silver.feeds.sales, g.silver.sales(), g.fact)


def layer_census(spark: SparkSession, feeds_dir: str) -> DataFrame:
    g = _gold(spark, feeds_dir)
    s = g.silver
    items = [
        ("bronze_customers", s.feeds.customers),
        ("bronze_products", s.feeds.products),
        ("bronze_stores", s.feeds.stores),
        ("bronze_sales", s.feeds.sales),
        ("silver_customers", s.customers.filter("valid")),
        ("silver_products", s.products.filter("valid")),
        ("silver_stores", s.stores.filter("valid")),
        ("silver_sales", g.valid_sales),
        ("gold_fact_sales", g.fact),
    ]
    return Q.labelled_counts("table_name", "row_count", items)


def duplicate_sale_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Q.duplicate_keys(read_feed(spark, feeds_dir, "sale_feed"), "sale_id")


def duplicate_key_count(spark: SparkSession, feeds_dir: str) -> DataFrame:
    g = _gold(spark, feeds_dir)
    bronze = Q.duplicated_key_count(g.silver.feeds.sales, "sale_id").select(
        F.lit("bronze_sales").alias("table_name"), "duplicated_keys"
    )
    gold = Q.duplicated_key_count(g.fact, "sale_id").select(F.lit("gold_fact_sales").alias("table_name"), "duplicated_keys")
    return bronze.unionByName(gold)


def quarantine_reason_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Q.quarantine_reason_counts(_silver(spark, feeds_dir).sales())


def quarantine_by_file(spark: SparkSession, feeds_dir: str) -> DataFrame:
    s = _silver(spark, feeds_dir)
    return Q.quarantine_by_file(s.feeds.sales, s.sales())


def late_arriving_sales(
    spark: SparkSession, feeds_dir: str, utc_offset: str = "-03:00", threshold_hours: float = 48
) -> DataFrame:
    return Q.late_arriving_sales(read_feed(spark, feeds_dir, "sale_feed"), utc_offset, threshold_hours)


def column_completeness(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Q.column_completeness({n: read_feed(spark, feeds_dir, n) for n in FEED_NAMES})


def orphan_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds.load(spark, feeds_dir)
    parents = [
        ("customer_id", "customer_feed", f.customers),
        ("product_id", "product_feed", f.products),
        ("store_id", "store_feed", f.stores),
    ]
    return Q.orphan_counts(f.sales, parents)


def rule_violations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Q.rule_violations(read_feed(spark, feeds_dir, "product_feed"), read_feed(spark, feeds_dir, "sale_feed"))


def fact_freshness(
    spark: SparkSession, feeds_dir: str, as_of: str = "2026-07-01 00:00:00", max_age_hours: float = 48
) -> DataFrame:
    return Q.fact_freshness(_gold(spark, feeds_dir).fact, as_of, max_age_hours)


def _one_sale(spark: SparkSession, feeds_dir: str, sale_id: int):
    """Silver parents, the landed rows of one sale and their labels.

    The id filter sits below deduplication, which groups by sale id, so it
    is pushed into the Parquet scan and only that sale's rows are read.
    """
    s = _silver(spark, feeds_dir)
    landed = Q.key_lookup(s.feeds.sales, "sale_id", sale_id)
    labelled = S.label_sales(landed, s.customers, s.products, s.stores)
    return s, landed, labelled


def trace_sale(spark: SparkSession, feeds_dir: str | Lakehouse, sale_id: int = 1000) -> DataFrame:
    """Where one sale ended up in bronze, silver, quarantine and gold, and why.

    Of a warehouse, the stored tables are searched by their sorted keys.
    """
    if isinstance(feeds_dir, Lakehouse):
        tables = feeds_dir.read("bronze", "sale_feed", merge_schema=True), R.labelled_silver_sales(feeds_dir), feeds_dir.read("gold", "fact_sales")
        return Q.trace_sale(*(Q.key_lookup(rows, "sale_id", sale_id) for rows in tables), sale_id)
    s, landed, labelled = _one_sale(spark, feeds_dir, sale_id)
    fact = G.fact_sales(labelled.filter(F.col("validation_error").isNull()), s.products)
    return Q.trace_sale(landed, labelled, fact, sale_id)


def sales_by_id_range(spark: SparkSession, feeds_dir: str | Lakehouse, lo: int = 1000, hi: int = 2000) -> DataFrame:
    """Landed sale rows with ``lo <= sale_id <= hi``, ordered by id; pushed into the scan."""
    stored = isinstance(feeds_dir, Lakehouse)
    sales = feeds_dir.read("bronze", "sale_feed", merge_schema=True) if stored else read_feed(spark, feeds_dir, "sale_feed")
    return Q.key_range(sales, "sale_id", lo, hi)


def sale_lookup(spark: SparkSession, feeds_dir: str | Lakehouse, sale_id: int = 1000) -> DataFrame:
    """The valid silver row of one sale, or no row."""
    if isinstance(feeds_dir, Lakehouse):
        return Q.key_lookup(feeds_dir.read("silver", "sales"), "sale_id", sale_id).select(*S.SALE_COLUMNS)
    _, _, labelled = _one_sale(spark, feeds_dir, sale_id)
    return labelled.filter(F.col("validation_error").isNull()).select(*S.SALE_COLUMNS)


def table_preview(
    spark: SparkSession, feeds_dir: str, n: int = 10, order: Sequence[str] | None = ("sale_id", "source_file")
) -> DataFrame:
    """The first ``n`` landed sale rows, by ``order`` when given (a top-n, not a full sort)."""
    sales = read_feed(spark, feeds_dir, "sale_feed")
    if order is None:
        return sales.limit(n)
    cols = list(order) + [c for c in sales.columns if c not in order]
    return sales.orderBy(*[F.col(c).asc_nulls_last() for c in cols]).limit(n)


# --- relational load ---------------------------------------------------------


def relational_load_constrained(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Check the feeds against the relational constraints; load them only when none is violated.

    Rows whose key a table already has are left out, so a repeated load adds nothing.
    """
    return REL.constrained_load(Feeds.load(spark, feeds_dir), REL.new_key_writer(_lake(spark, feeds_dir)))


# --- history -----------------------------------------------------------------


def customer_scd2_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return H.customer_versions(read_feed(spark, feeds_dir, "customer_feed"))


def product_price_changes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return H.product_price_changes(read_feed(spark, feeds_dir, "product_feed"))


# --- approximate ---------------------------------------------------------------


def approx_daily_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return X.approx_daily_customers(_gold(spark, feeds_dir).fact)


def approx_store_buyers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return X.approx_store_buyers(_gold(spark, feeds_dir).fact)


def approx_ticket_quantiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return X.approx_ticket_quantiles(_view(spark, feeds_dir, ("stores",)))


def approx_top_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return X.approx_top_products(_gold(spark, feeds_dir).fact)
