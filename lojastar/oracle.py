"""Reference SQL for the jobs, written for DuckDB over the feed tables.

Each constant is a complete query over the views ``customer_feed``,
``product_feed``, ``store_feed`` and ``sale_feed``. It restates a job's
definition independently of the Spark code, so tests can compare the two.
The silver and gold layers are a shared chain of common table expressions in
``sql/layers.sql``. Parameters are the jobs' defaults.
"""

from __future__ import annotations

from pathlib import Path

LAYERS = (Path(__file__).parent / "sql" / "layers.sql").read_text()


def half_up(num: str, den: str, scale: int = 2) -> str:
    """SQL for ``num / den`` rounded half away from zero, exact in whole units.

    ``num`` and ``den`` are integer or two-place decimal expressions. DuckDB
    divides decimals in floating point, so the quotient is formed from
    128-bit integers instead.
    """
    n = f"(CAST(({num}) * 100 AS HUGEINT) * {10**scale})"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    if scale == 0:
        return f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST({q} AS DECIMAL(38,0)) END)"
    unit = "0." + "0" * (scale - 1) + "1"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(CAST({q} AS DECIMAL({38 - scale},0)) * "
        f"CAST({unit} AS DECIMAL({scale + 1},{scale})) AS DECIMAL(38,{scale})) END)"
    )


def pct(part: str, whole: str, scale: int = 2) -> str:
    return half_up(f"({part}) * 100", whole, scale)


def _q(body: str) -> str:
    return LAYERS + body


MONEY_SUM = "CAST(sum({c}) AS DECIMAL(38,2))"


def msum(c: str) -> str:
    return MONEY_SUM.format(c=c)


SALE_OUT = (
    "sale_id, customer_id, product_id, store_id, quantity, unit_price, discount, payment_method, sale_timestamp"
)

BRONZE_FEED_COUNTS = """
SELECT 'customer_feed' AS feed, source_file, max(landed_at) AS landed_at, count(*) AS rows FROM customer_feed GROUP BY source_file
UNION ALL SELECT 'product_feed', source_file, max(landed_at), count(*) FROM product_feed GROUP BY source_file
UNION ALL SELECT 'store_feed', source_file, max(landed_at), count(*) FROM store_feed GROUP BY source_file
UNION ALL SELECT 'sale_feed', source_file, max(landed_at), count(*) FROM sale_feed GROUP BY source_file
"""

SILVER_CUSTOMERS = _q("SELECT customer_id, name, email, city, state, created_at, valid FROM c_silver")

SILVER_PRODUCTS = _q(
    "SELECT product_id, product_name, category, brand, cost, price, created_at, valid FROM p_silver"
)

SILVER_STORES = _q("SELECT store_id, store_name, city, state, region, valid FROM st_silver")

SILVER_SALES = _q(f"SELECT {SALE_OUT}, validation_error FROM s_label")

SILVER_SALES_STRICT = _q(
    f"""
SELECT {SALE_OUT},
       CASE WHEN validation_error IS NOT NULL THEN validation_error
            WHEN discount > quantity * unit_price THEN 'DISCOUNT_EXCEEDS_GROSS'
            WHEN payment_method IS NULL
                 OR payment_method NOT IN ('Pix', 'Cartão de Crédito', 'Cartão de Débito', 'Dinheiro', 'Boleto')
                 THEN 'INVALID_PAYMENT_METHOD'
       END AS validation_error
FROM s_label
"""
)

SILVER_CENSUS = _q(
    """
SELECT 'customers' AS table_name, count(*) FILTER (WHERE valid) AS row_count FROM c_silver
UNION ALL SELECT 'customers_quarantine', count(*) FILTER (WHERE NOT valid) FROM c_silver
UNION ALL SELECT 'products', count(*) FILTER (WHERE valid) FROM p_silver
UNION ALL SELECT 'products_quarantine', count(*) FILTER (WHERE NOT valid) FROM p_silver
UNION ALL SELECT 'stores', count(*) FILTER (WHERE valid) FROM st_silver
UNION ALL SELECT 'stores_quarantine', count(*) FILTER (WHERE NOT valid) FROM st_silver
UNION ALL SELECT 'sales', count(*) FILTER (WHERE validation_error IS NULL) FROM s_label
UNION ALL SELECT 'sales_quarantine', count(*) FILTER (WHERE validation_error IS NOT NULL) FROM s_label
"""
)

GOLD_DIM_CUSTOMERS = _q("SELECT customer_id, name, email, city, state, created_at FROM c_silver WHERE valid")
GOLD_DIM_PRODUCTS = _q("SELECT product_id, product_name, category, brand, cost, price FROM p_silver WHERE valid")
GOLD_DIM_STORES = _q("SELECT store_id, store_name, city, state, region FROM st_silver WHERE valid")

GOLD_DIM_DATE = _q(
    """
SELECT d AS date,
       CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       monthname(d) AS month_name
FROM (SELECT DISTINCT CAST(sale_timestamp AS DATE) AS d FROM s_label WHERE validation_error IS NULL)
"""
)

GOLD_FACT_SALES = _q("SELECT * FROM fact")

GOLD_SALES_DAILY = _q(
    f"""
SELECT date_id, {msum('net_amount')} AS revenue, {msum('profit')} AS profit,
       CAST(sum(quantity) AS BIGINT) AS units_sold, count(DISTINCT customer_id) AS customers,
       {half_up(msum('net_amount'), 'count(net_amount)')} AS average_ticket
FROM fact GROUP BY date_id
"""
)

GOLD_PRODUCT_PERFORMANCE = _q(
    f"""
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units_sold, {msum('net_amount')} AS revenue,
       {msum('profit')} AS profit, count(DISTINCT sale_id) AS orders
FROM fact GROUP BY product_id
"""
)

GOLD_STORE_PERFORMANCE = _q(
    f"""
SELECT store_id, {msum('net_amount')} AS revenue, {msum('profit')} AS profit,
       CAST(sum(quantity) AS BIGINT) AS units_sold, count(DISTINCT sale_id) AS orders
FROM fact GROUP BY store_id
"""
)

GOLD_CUSTOMER_360 = _q(
    f"""
SELECT customer_id, count(DISTINCT sale_id) AS total_orders, {msum('net_amount')} AS total_spent,
       {half_up(msum('net_amount'), 'count(net_amount)')} AS average_ticket, max(sale_timestamp) AS last_purchase
FROM fact GROUP BY customer_id
"""
)

SALES_ANALYTICS_VIEW = _q("SELECT * FROM sales_view")

_KPIS = f"""
SELECT count(DISTINCT sale_id) AS total_sales, {msum('net_amount')} AS total_revenue,
       {msum('profit')} AS total_profit,
       {pct(msum('profit'), msum('net_amount'))} AS avg_profit_margin,
       {half_up(msum('net_amount'), 'count(net_amount)')} AS average_ticket,
       CAST(sum(quantity) AS BIGINT) AS units_sold
FROM sales_view
"""

DASHBOARD_KPIS = _q(_KPIS)

DASHBOARD_SLICE = _q(
    _KPIS
    + """
WHERE date BETWEEN DATE '2025-03-01' AND DATE '2025-12-31'
  AND region IN ('Sudeste', 'Sul')
  AND category IN ('Eletrônicos', 'Informática', 'Celulares')
"""
)

REVENUE_TREND = _q(
    f"SELECT date, {msum('net_amount')} AS revenue, {msum('profit')} AS profit FROM sales_view GROUP BY date ORDER BY date"
)

REGION_SUMMARY = _q(
    f"""
SELECT region, {msum('net_amount')} AS revenue, {msum('profit')} AS profit, count(DISTINCT sale_id) AS sales
FROM sales_view GROUP BY region ORDER BY revenue DESC NULLS LAST, region ASC NULLS LAST
"""
)

CATEGORY_SUMMARY = _q(
    f"""
SELECT category, CAST(sum(quantity) AS BIGINT) AS units_sold, {msum('net_amount')} AS revenue,
       {msum('profit')} AS profit, {pct(msum('profit'), msum('net_amount'))} AS margin_pct
FROM sales_view GROUP BY category ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST
"""
)

TOP_PRODUCTS = _q(
    f"""
SELECT product_name, category, CAST(sum(quantity) AS BIGINT) AS units_sold, {msum('net_amount')} AS revenue,
       {msum('profit')} AS profit
FROM sales_view GROUP BY product_name, category
ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST LIMIT 10
"""
)

TOP_STORES = _q(
    f"""
SELECT store_name, region, count(DISTINCT sale_id) AS sales, CAST(sum(quantity) AS BIGINT) AS units_sold,
       {msum('net_amount')} AS revenue, {msum('profit')} AS profit
FROM sales_view GROUP BY store_name, region
ORDER BY revenue DESC NULLS LAST, store_name ASC NULLS LAST, region ASC NULLS LAST LIMIT 10
"""
)

PAYMENT_SHARE = _q(
    f"""
SELECT payment_method, sales, revenue, {pct('sales', 'sum(sales) OVER ()')} AS sales_share_pct
FROM (SELECT payment_method, count(DISTINCT sale_id) AS sales, {msum('net_amount')} AS revenue
      FROM sales_view GROUP BY payment_method)
ORDER BY revenue DESC NULLS LAST, payment_method ASC NULLS LAST
"""
)

SALES_TOTALS = _q(
    f"""
SELECT {msum('net_amount')} AS revenue, {msum('profit')} AS profit,
       {half_up(msum('net_amount'), 'count(net_amount)')} AS average_ticket
FROM fact
"""
)

REVENUE_BY_REGION = _q(
    f"""
SELECT t.region, {msum('f.net_amount')} AS revenue
FROM fact f JOIN (SELECT * FROM st_silver WHERE valid) t ON t.store_id = f.store_id
GROUP BY t.region ORDER BY revenue DESC NULLS LAST, t.region ASC NULLS LAST
"""
)

TOP_PRODUCT_NAMES = _q(
    f"""
SELECT p.product_name, CAST(sum(f.quantity) AS BIGINT) AS units_sold, {msum('f.net_amount')} AS revenue
FROM fact f JOIN (SELECT * FROM p_silver WHERE valid) p ON p.product_id = f.product_id
GROUP BY p.product_name ORDER BY revenue DESC NULLS LAST, p.product_name ASC NULLS LAST LIMIT 10
"""
)

MONTHLY_REGION_CATEGORY = _q(
    f"""
SELECT month, region, category, revenue, profit, units_sold, sales, {pct('profit', 'revenue')} AS margin_pct
FROM (SELECT CAST(date_trunc('month', sale_timestamp) AS DATE) AS month, region, category,
             {msum('net_amount')} AS revenue, {msum('profit')} AS profit,
             CAST(sum(quantity) AS BIGINT) AS units_sold, count(DISTINCT sale_id) AS sales
      FROM sales_view GROUP BY ALL)
"""
)

STORE_RANK_IN_REGION = _q(
    f"""
SELECT store_id, store_name, region, revenue,
       CAST(rank() OVER (PARTITION BY region ORDER BY revenue DESC) AS INTEGER) AS rank_in_region,
       {pct('revenue', 'sum(revenue) OVER (PARTITION BY region)')} AS region_share_pct
FROM (SELECT store_id, store_name, region, {msum('net_amount')} AS revenue FROM sales_view GROUP BY ALL)
"""
)

MONTHLY_REVENUE_GROWTH = _q(
    f"""
, m AS (SELECT region, CAST(date_trunc('month', sale_timestamp) AS DATE) AS month,
                  {msum('net_amount')} AS revenue FROM sales_view GROUP BY ALL),
     prev AS (SELECT a.region, a.month, a.revenue, b.revenue AS previous_revenue
           FROM m a LEFT JOIN m b ON a.region IS NOT DISTINCT FROM b.region
                                 AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE))
SELECT region, month, revenue, previous_revenue,
       {pct('revenue - previous_revenue', 'previous_revenue')} AS growth_pct
FROM prev
"""
)

RUNNING_STORE_REVENUE = _q(
    f"""
SELECT store_id, date, daily_revenue,
       CAST(sum(daily_revenue) OVER (PARTITION BY store_id ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_revenue
FROM (SELECT store_id, CAST(sale_timestamp AS DATE) AS date, {msum('net_amount')} AS daily_revenue
      FROM fact GROUP BY ALL)
"""
)

HOURLY_WEEKDAY_PROFILE = _q(
    f"""
SELECT CAST(dayofweek(sale_timestamp) + 1 AS INTEGER) AS day_of_week, CAST(hour(sale_timestamp) AS INTEGER) AS hour,
       count(*) AS sales, {msum('net_amount')} AS revenue,
       {half_up(msum('net_amount'), 'count(net_amount)')} AS average_ticket
FROM fact GROUP BY ALL
"""
)

BRAND_MARGIN = _q(
    f"""
SELECT brand, category, revenue, profit, units_sold, {pct('profit', 'revenue')} AS margin_pct
FROM (SELECT brand, category, {msum('net_amount')} AS revenue, {msum('profit')} AS profit,
             CAST(sum(quantity) AS BIGINT) AS units_sold FROM sales_view GROUP BY ALL)
ORDER BY revenue DESC NULLS LAST, brand ASC NULLS LAST, category ASC NULLS LAST
"""
)

LOSS_MAKING_SALES = _q(
    """
SELECT sale_id, product_id, store_id, net_amount, total_cost, profit FROM fact
WHERE profit < 0 ORDER BY profit ASC, sale_id ASC
"""
)

CUSTOMER_STATE_SUMMARY = _q(
    f"""
SELECT state, buyers, sales, revenue, {half_up('revenue', 'buyers')} AS revenue_per_buyer
FROM (SELECT state, count(DISTINCT customer_id) AS buyers, count(DISTINCT sale_id) AS sales,
             {msum('net_amount')} AS revenue FROM sales_view GROUP BY state)
"""
)

DISCOUNT_BY_PAYMENT = _q(
    f"""
SELECT payment_method, sales, discounted_sales, discount_total, {pct('discount_total', 'gross')} AS discount_rate_pct
FROM (SELECT payment_method, count(*) AS sales, count(*) FILTER (WHERE discount > 0) AS discounted_sales,
             {msum('discount')} AS discount_total, {msum('gross_amount')} AS gross
      FROM fact GROUP BY payment_method)
"""
)

CUSTOMER_COHORT_REVENUE = _q(
    f"""
SELECT cohort_month, activity_month, count(DISTINCT f.customer_id) AS buyers, {msum('f.net_amount')} AS revenue
FROM (SELECT customer_id, net_amount, CAST(date_trunc('month', sale_timestamp) AS DATE) AS activity_month FROM fact) f
JOIN (SELECT customer_id, CAST(date_trunc('month', min(sale_timestamp)) AS DATE) AS cohort_month
      FROM fact GROUP BY customer_id) c ON c.customer_id = f.customer_id
GROUP BY cohort_month, activity_month
"""
)

TOP_CUSTOMERS_PER_STATE = _q(
    f"""
SELECT state, rank_in_state, customer_id, total_spent, sales FROM (
  SELECT state, customer_id, total_spent, sales,
         CAST(row_number() OVER (PARTITION BY state ORDER BY total_spent DESC, customer_id ASC) AS INTEGER) AS rank_in_state
  FROM (SELECT state, customer_id, {msum('net_amount')} AS total_spent, count(DISTINCT sale_id) AS sales
        FROM sales_view GROUP BY state, customer_id))
WHERE rank_in_state <= 5
"""
)

VALIDATION_TOTALS = _q(
    """
SELECT (SELECT count(*) FROM sale_feed) AS total_bronze,
       (SELECT count(*) FROM s_label WHERE validation_error IS NULL) AS total_valid,
       (SELECT count(*) FROM s_label WHERE validation_error IS NOT NULL) AS total_invalid
"""
)

REJECTION_RATE = _q(
    f"""
SELECT valid_rows, invalid_rows, valid_rows + invalid_rows AS total_rows,
       CAST({pct('invalid_rows', 'valid_rows + invalid_rows')} AS DOUBLE) AS rejection_rate_pct
FROM (SELECT count(*) FILTER (WHERE validation_error IS NULL) AS valid_rows,
             count(*) FILTER (WHERE validation_error IS NOT NULL) AS invalid_rows FROM s_label)
"""
)

RECONCILE_LAYERS = _q(
    """
SELECT bronze_rows, bronze_rows - distinct_ids AS duplicates_removed, silver_rows, quarantine_rows, gold_rows,
       bronze_rows = bronze_rows - distinct_ids + silver_rows + quarantine_rows AS bronze_balanced,
       gold_rows = silver_rows AS gold_matches
FROM (SELECT (SELECT count(*) FROM sale_feed) AS bronze_rows,
             (SELECT count(*) FROM (SELECT DISTINCT sale_id FROM sale_feed)) AS distinct_ids,
             (SELECT count(*) FROM s_label WHERE validation_error IS NULL) AS silver_rows,
             (SELECT count(*) FROM s_label WHERE validation_error IS NOT NULL) AS quarantine_rows,
             (SELECT count(*) FROM fact) AS gold_rows)
"""
)

LAYER_CENSUS = _q(
    """
SELECT 'bronze_customers' AS table_name, (SELECT count(*) FROM customer_feed) AS row_count
UNION ALL SELECT 'bronze_products', (SELECT count(*) FROM product_feed)
UNION ALL SELECT 'bronze_stores', (SELECT count(*) FROM store_feed)
UNION ALL SELECT 'bronze_sales', (SELECT count(*) FROM sale_feed)
UNION ALL SELECT 'silver_customers', (SELECT count(*) FROM c_silver WHERE valid)
UNION ALL SELECT 'silver_products', (SELECT count(*) FROM p_silver WHERE valid)
UNION ALL SELECT 'silver_stores', (SELECT count(*) FROM st_silver WHERE valid)
UNION ALL SELECT 'silver_sales', (SELECT count(*) FROM s_label WHERE validation_error IS NULL)
UNION ALL SELECT 'gold_fact_sales', (SELECT count(*) FROM fact)
"""
)

DUPLICATE_SALE_KEYS = """
SELECT sale_id, count(*) AS occurrences FROM sale_feed GROUP BY sale_id HAVING count(*) > 1
"""

DUPLICATE_KEY_COUNT = _q(
    """
SELECT 'bronze_sales' AS table_name,
       (SELECT count(*) FROM (SELECT sale_id FROM sale_feed GROUP BY sale_id HAVING count(*) > 1)) AS duplicated_keys
UNION ALL
SELECT 'gold_fact_sales', (SELECT count(*) FROM (SELECT sale_id FROM fact GROUP BY sale_id HAVING count(*) > 1))
"""
)

QUARANTINE_REASON_COUNTS = _q(
    f"""
SELECT validation_error, sales, CAST({pct('sales', 'sum(sales) OVER ()')} AS DOUBLE) AS share_pct
FROM (SELECT validation_error, count(*) AS sales FROM s_label WHERE validation_error IS NOT NULL GROUP BY ALL)
ORDER BY sales DESC, validation_error ASC
"""
)

QUARANTINE_BY_FILE = _q(
    f"""
SELECT f.source_file, f.landed_at, coalesce(v, 0) AS valid_rows, coalesce(q, 0) AS quarantined_rows,
       CAST({pct('coalesce(q, 0)', 'coalesce(v, 0) + coalesce(q, 0)')} AS DOUBLE) AS rejection_pct
FROM (SELECT source_file, max(landed_at) AS landed_at FROM sale_feed GROUP BY source_file) f
LEFT JOIN (SELECT source_file, count(*) FILTER (WHERE validation_error IS NULL) AS v,
                  count(*) FILTER (WHERE validation_error IS NOT NULL) AS q
           FROM s_label GROUP BY source_file) s ON s.source_file = f.source_file
"""
)

LATE_ARRIVING_SALES = _q(
    """
SELECT source_file, count(*) AS timed_rows,
       count(*) FILTER (WHERE late_us > 172800000000) AS late_rows,
       count(*) FILTER (WHERE late_us < 0) AS future_rows,
       max(late_us) / 3600000000.0 AS max_lateness_hours
FROM (SELECT source_file,
             epoch_us(landed_at) - (epoch_us(sale_timestamp) + 10800000000) AS late_us
      FROM s_clean WHERE sale_timestamp IS NOT NULL)
GROUP BY source_file
"""
)

ORPHAN_COUNTS = """
SELECT 'customer_id' AS child_column, 'customer_feed' AS parent_table,
       (SELECT count(*) FROM sale_feed s WHERE s.customer_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM customer_feed c WHERE c.customer_id = s.customer_id)) AS orphans
UNION ALL
SELECT 'product_id', 'product_feed',
       (SELECT count(*) FROM sale_feed s WHERE s.product_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM product_feed p WHERE p.product_id = s.product_id))
UNION ALL
SELECT 'store_id', 'store_feed',
       (SELECT count(*) FROM sale_feed s WHERE s.store_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM store_feed t WHERE t.store_id = s.store_id))
"""

RULE_VIOLATIONS = """
SELECT 'price_above_cost' AS rule,
       (SELECT count(*) FROM product_feed WHERE isnan(price) OR isnan(cost) OR price <= cost) AS violations
UNION ALL SELECT 'positive_quantity', (SELECT count(*) FROM sale_feed WHERE quantity <= 0)
UNION ALL SELECT 'positive_unit_price', (SELECT count(*) FROM sale_feed WHERE isnan(unit_price) OR unit_price <= 0)
UNION ALL SELECT 'non_negative_discount', (SELECT count(*) FROM sale_feed WHERE isnan(discount) OR discount < 0)
"""

FACT_FRESHNESS = _q(
    """
SELECT latest_sale, age_seconds, coalesce(age_seconds > 48 * 3600, true) AS stale
FROM (SELECT latest_sale,
             CAST(trunc((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(latest_sale)) / 1000000.0) AS BIGINT)
               AS age_seconds
      FROM (SELECT max(sale_timestamp) AS latest_sale FROM fact))
"""
)

TRACE_SALE = _q(
    """
SELECT 'bronze' AS layer, sale_id, customer_id, product_id, store_id, quantity, unit_price, discount,
       payment_method, source_file, CAST(NULL AS VARCHAR) AS validation_error, CAST(NULL AS DECIMAL(18,2)) AS net_amount
FROM sale_feed WHERE sale_id = 1000
UNION ALL
SELECT CASE WHEN validation_error IS NULL THEN 'silver' ELSE 'quarantine' END, sale_id, customer_id, product_id,
       store_id, quantity, CAST(unit_price AS DOUBLE), CAST(discount AS DOUBLE), payment_method, NULL,
       validation_error, NULL
FROM s_label WHERE sale_id = 1000
UNION ALL
SELECT 'gold', sale_id, customer_id, product_id, store_id, quantity, CAST(unit_price AS DOUBLE),
       CAST(discount AS DOUBLE), payment_method, NULL, NULL, net_amount
FROM fact WHERE sale_id = 1000
"""
)

SALES_BY_ID_RANGE = "SELECT * FROM sale_feed WHERE sale_id BETWEEN 1000 AND 2000 ORDER BY sale_id"

SALE_LOOKUP = _q(f"SELECT {SALE_OUT} FROM s_label WHERE validation_error IS NULL AND sale_id = 1000")

TABLE_PREVIEW = """
SELECT * FROM sale_feed
ORDER BY sale_id ASC NULLS LAST, source_file ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST,
         store_id ASC NULLS LAST, quantity ASC NULLS LAST, unit_price ASC NULLS LAST, discount ASC NULLS LAST,
         payment_method ASC NULLS LAST, sale_timestamp ASC NULLS LAST, landed_at ASC NULLS LAST
LIMIT 10
"""

CUSTOMER_SCD2_HISTORY = _q(
    """
, per_file AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, source_file ORDER BY landed_at DESC,
           name ASC NULLS LAST, email ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST,
           created_at ASC NULLS LAST) AS rn
    FROM c_clean WHERE customer_id IS NOT NULL) WHERE rn = 1
), flagged AS (
  SELECT *, lag(struct_pack(name := name, email := email, city := city, state := state))
              OVER (PARTITION BY customer_id ORDER BY landed_at, source_file) AS prev
  FROM per_file
), starts AS (
  SELECT * FROM flagged
  WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(name := name, email := email, city := city, state := state)
)
SELECT customer_id, name, email, city, state, created_at, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at, source_file) AS valid_to,
       lead(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at, source_file) IS NULL AS is_current
FROM starts
"""
)

PRODUCT_PRICE_CHANGES = _q(
    f"""
, per_file AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, source_file ORDER BY landed_at DESC,
           product_name ASC NULLS LAST, category ASC NULLS LAST, brand ASC NULLS LAST, cost ASC NULLS LAST,
           price ASC NULLS LAST, created_at ASC NULLS LAST) AS rn
    FROM p_clean WHERE product_id IS NOT NULL) WHERE rn = 1
), seq AS (
  SELECT product_id, landed_at, price,
         lag(price) OVER (PARTITION BY product_id ORDER BY landed_at, source_file) AS old_price,
         row_number() OVER (PARTITION BY product_id ORDER BY landed_at, source_file) AS nth
  FROM per_file
)
SELECT product_id, landed_at AS changed_at, old_price, price AS new_price,
       {pct('price - old_price', 'old_price')} AS change_pct
FROM seq WHERE nth > 1 AND price IS DISTINCT FROM old_price
"""
)

MONTHLY_REPEAT_CUSTOMERS = _q(
    f"""
, active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', sale_timestamp) AS DATE) AS month FROM fact),
firsts AS (SELECT customer_id, min(month) AS first_month FROM active GROUP BY customer_id)
SELECT month, buyers, buyers - returning_buyers AS new_buyers, returning_buyers,
       {pct('returning_buyers', 'buyers')} AS repeat_rate_pct
FROM (SELECT a.month, count(*) AS buyers, count(*) FILTER (WHERE a.month > f.first_month) AS returning_buyers
      FROM active a JOIN firsts f ON f.customer_id IS NOT DISTINCT FROM a.customer_id GROUP BY a.month)
"""
)

DISCOUNT_DEPTH_BY_CATEGORY = _q(
    f"""
SELECT category, discount_pct, count(*) AS sales, {msum('net_amount')} AS revenue, {msum('discount')} AS discount_total
FROM (SELECT *, CAST({half_up('discount * 100', 'gross_amount', 0)} AS INTEGER) AS discount_pct FROM sales_view)
GROUP BY category, discount_pct
"""
)

MONTHLY_REJECTION_TREND = _q(
    f"""
SELECT month, survivors, quarantined, CAST({pct('quarantined', 'survivors')} AS DOUBLE) AS rejection_pct
FROM (SELECT CAST(date_trunc('month', sale_timestamp) AS DATE) AS month, count(*) AS survivors,
             count(*) FILTER (WHERE validation_error IS NOT NULL) AS quarantined
      FROM s_label GROUP BY ALL)
"""
)

def _completeness_sql() -> str:
    from lojastar.sources.feeds import EXPECTED_SCHEMAS

    parts = []
    for feed, schema in EXPECTED_SCHEMAS.items():
        columns = list(schema.fieldNames())
        if feed == "product_feed":
            columns.insert(columns.index("created_at") + 1, "created_ad")
        for c in columns:
            nulls = f"count(*) FILTER (WHERE {c} IS NULL)"
            parts.append(
                f"SELECT '{feed}' AS table_name, '{c}' AS column_name, count(*) AS rows, {nulls} AS nulls, "
                f"CAST({pct(f'count(*) - {nulls}', 'count(*)')} AS DOUBLE) AS filled_pct FROM {feed}"
            )
    return "\nUNION ALL\n".join(parts)


COLUMN_COMPLETENESS = _completeness_sql()

_DATE_TEXT = r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?"
_SALE_TIME = r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?"


def _violation(table: str, feed: str, column: str, rule: str, fails: str) -> str:
    return f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, count(*) AS violations FROM {feed} WHERE {fails}"


def _bad_money(c: str) -> str:
    return f"{c} IS NOT NULL AND (isnan({c}) OR try_cast(CAST({c} AS VARCHAR) AS DECIMAL(10,2)) IS NULL)"


def _unparsed(c: str, pattern: str, text: str) -> str:
    return f"{c} IS NOT NULL AND (NOT regexp_full_match({c}, '{pattern}') OR try_cast({text} AS TIMESTAMP) IS NULL)"


_CHECKS = [
    ("customers", "customer_feed", "customer_id", "not_null", "customer_id IS NULL"),
    ("customers", "customer_feed", "name", "not_null", "name IS NULL"),
    ("customers", "customer_feed", "email", "not_null", "email IS NULL"),
    ("customers", "customer_feed", "created_at", "not_null", "created_at IS NULL"),
    ("customers", "customer_feed", "name", "max_length", "length(name) > 150"),
    ("customers", "customer_feed", "email", "max_length", "length(email) > 150"),
    ("customers", "customer_feed", "city", "max_length", "length(city) > 100"),
    ("customers", "customer_feed", "state", "max_length", "length(state) > 2"),
    ("customers", "customer_feed", "created_at", "type", _unparsed("created_at", _DATE_TEXT, "created_at")),
    ("products", "product_feed", "product_id", "not_null", "product_id IS NULL"),
    ("products", "product_feed", "product_name", "not_null", "product_name IS NULL"),
    ("products", "product_feed", "cost", "not_null", "cost IS NULL"),
    ("products", "product_feed", "price", "not_null", "price IS NULL"),
    ("products", "product_feed", "created_at", "not_null", "created_at IS NULL"),
    ("products", "product_feed", "product_name", "max_length", "length(product_name) > 200"),
    ("products", "product_feed", "category", "max_length", "length(category) > 100"),
    ("products", "product_feed", "brand", "max_length", "length(brand) > 100"),
    ("products", "product_feed", "cost", "numeric", _bad_money("cost")),
    ("products", "product_feed", "price", "numeric", _bad_money("price")),
    ("products", "product_feed", "created_at", "type", _unparsed("created_at", _DATE_TEXT, "created_at")),
    ("stores", "store_feed", "store_id", "not_null", "store_id IS NULL"),
    ("stores", "store_feed", "store_name", "not_null", "store_name IS NULL"),
    ("stores", "store_feed", "store_name", "max_length", "length(store_name) > 150"),
    ("stores", "store_feed", "city", "max_length", "length(city) > 100"),
    ("stores", "store_feed", "state", "max_length", "length(state) > 2"),
    ("stores", "store_feed", "region", "max_length", "length(region) > 50"),
    ("sales", "sale_feed", "sale_id", "not_null", "sale_id IS NULL"),
    ("sales", "sale_feed", "customer_id", "not_null", "customer_id IS NULL"),
    ("sales", "sale_feed", "product_id", "not_null", "product_id IS NULL"),
    ("sales", "sale_feed", "store_id", "not_null", "store_id IS NULL"),
    ("sales", "sale_feed", "quantity", "not_null", "quantity IS NULL"),
    ("sales", "sale_feed", "unit_price", "not_null", "unit_price IS NULL"),
    ("sales", "sale_feed", "sale_timestamp", "not_null", "sale_timestamp IS NULL"),
    ("sales", "sale_feed", "payment_method", "max_length", "length(payment_method) > 50"),
    ("sales", "sale_feed", "unit_price", "numeric", _bad_money("unit_price")),
    ("sales", "sale_feed", "discount", "numeric", _bad_money("discount")),
    ("sales", "sale_feed", "sale_timestamp", "type", _unparsed("sale_timestamp", _SALE_TIME, "replace(sale_timestamp, 'T', ' ')")),
    ("sales", "sale_feed s", "customer_id", "foreign_key",
     "s.customer_id IS NOT NULL AND s.customer_id NOT IN (SELECT customer_id FROM customer_feed WHERE customer_id IS NOT NULL)"),
    ("sales", "sale_feed s", "product_id", "foreign_key",
     "s.product_id IS NOT NULL AND s.product_id NOT IN (SELECT product_id FROM product_feed WHERE product_id IS NOT NULL)"),
    ("sales", "sale_feed s", "store_id", "foreign_key",
     "s.store_id IS NOT NULL AND s.store_id NOT IN (SELECT store_id FROM store_feed WHERE store_id IS NOT NULL)"),
]

RELATIONAL_LOAD_CONSTRAINED = (
    "SELECT * FROM (\n" + "\nUNION ALL\n".join(_violation(*c) for c in _CHECKS) + "\n) WHERE violations > 0"
)

# Query name -> reference SQL.
# the value of a double in cents, rounded half up as decimal text would be
CENTS = "CASE WHEN NOT isnan({c}) THEN try_cast(CAST({c} AS VARCHAR) AS DECIMAL(18,2)) END"

STORE_REVENUE_VS_TARGET = _q(
    f""", revenue AS (
  SELECT store_id, CAST(isoyear(sale_timestamp) AS INTEGER) AS iso_year, CAST(week(sale_timestamp) AS INTEGER) AS iso_week,
         sum(net_amount) AS revenue FROM fact GROUP BY ALL
), planned AS (
  SELECT *, {CENTS.format(c='target_revenue')} AS target FROM store_target_feed
), targets AS (
  SELECT store_id, iso_year, iso_week, target FROM planned
  WHERE store_id IS NOT NULL AND iso_year IS NOT NULL AND iso_week IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id, iso_year, iso_week ORDER BY landed_at DESC, target NULLS LAST) = 1
), weeks AS (
  SELECT store_id, iso_year, iso_week, CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue, target
  FROM revenue FULL JOIN targets USING (store_id, iso_year, iso_week)
)
SELECT *, revenue - target AS gap, {pct('revenue', 'target')} AS attainment_pct FROM weeks"""
)

SALES_AT_DAY_COST = _q(
    f""", costs AS (
  SELECT *, {CENTS.format(c='cost')} AS day_cost FROM product_cost_feed
), held AS (
  SELECT product_id, valid_from, day_cost FROM costs WHERE product_id IS NOT NULL AND valid_from IS NOT NULL AND day_cost > 0
  QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY landed_at DESC, day_cost) = 1
)
SELECT f.sale_id, f.product_id, CAST(f.sale_timestamp AS DATE) AS sale_date, h.day_cost,
       f.net_amount - f.quantity * h.day_cost AS day_profit, f.profit AS current_profit
FROM fact f ASOF LEFT JOIN held h ON f.product_id = h.product_id AND CAST(f.sale_timestamp AS DATE) >= h.valid_from"""
)

PROFIT_CHANGE_DRIVERS = _q(
    f""", costed AS (
  SELECT f.product_id, date_trunc('month', f.sale_timestamp)::DATE AS month, f.quantity, f.net_amount, f.quantity * h.day_cost AS cost
  FROM fact f ASOF JOIN (
    SELECT product_id, valid_from, {CENTS.format(c='cost')} AS day_cost FROM product_cost_feed
    WHERE product_id IS NOT NULL AND valid_from IS NOT NULL AND {CENTS.format(c='cost')} > 0
    QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY landed_at DESC, day_cost) = 1
  ) h ON f.product_id = h.product_id AND CAST(f.sale_timestamp AS DATE) >= h.valid_from
), sold AS (
  SELECT product_id, month, sum(quantity) AS q, {msum('net_amount')} AS n, {msum('cost')} AS c FROM costed GROUP BY ALL
), pairs AS (
  SELECT coalesce(a.product_id, b.product_id) AS product_id, coalesce(a.month, CAST(b.month + INTERVAL 1 MONTH AS DATE)) AS month,
         a.q, a.n, a.c, b.q AS q0, b.n AS n0, b.c AS c0
  FROM sold a FULL JOIN sold b ON a.product_id = b.product_id AND a.month = b.month + INTERVAL 1 MONTH
), scaled AS (
  SELECT *, {half_up('n0 * q', 'q0')} AS r, {half_up('c0 * q', 'q0')} AS k FROM pairs
  WHERE month > (SELECT min(month) FROM sold) AND month <= (SELECT max(month) FROM sold)
)
SELECT month, p.category, {msum('coalesce(n0 - c0, 0)')} AS previous_profit, {msum('coalesce(n - c, 0)')} AS profit,
       {msum('CASE WHEN q > 0 AND q0 > 0 THEN (r - k) - (n0 - c0) ELSE 0 END')} AS volume_effect,
       {msum('CASE WHEN q > 0 AND q0 > 0 THEN n - r ELSE 0 END')} AS price_effect,
       {msum('CASE WHEN q > 0 AND q0 > 0 THEN k - c ELSE 0 END')} AS cost_effect,
       {msum('CASE WHEN q IS NULL THEN c0 - n0 WHEN q0 IS NULL THEN n - c ELSE 0 END')} AS range_effect
FROM scaled JOIN (SELECT product_id, category FROM p_silver WHERE valid) p USING (product_id) GROUP BY month, p.category"""
)

CUSTOMER_RFM_SCORES = _q(
    """, buyers AS (
  SELECT customer_id, CAST(max(CAST(sale_timestamp AS DATE)) AS DATE) AS last_sale, count(*) AS frequency, sum(net_amount) AS monetary
  FROM fact GROUP BY ALL
), measured AS (
  SELECT *, CAST(max(last_sale) OVER () - last_sale AS INTEGER) AS recency_days, count(*) OVER () AS n FROM buyers
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // n AS INTEGER) AS monetary_score
FROM measured"""
)

ALSO_BOUGHT_PRODUCTS = _q(
    f""", bought AS (
  SELECT DISTINCT customer_id, product_id FROM fact WHERE customer_id <> 1
), buyers AS (
  SELECT product_id, count(*) AS buyers FROM bought GROUP BY ALL
), shared AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_buyers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_buyers DESC, other_product_id) AS position FROM shared
)
SELECT product_id, position, other_product_id, shared_buyers, buyers, {pct('shared_buyers', 'buyers')} AS share_pct
FROM ranked JOIN buyers USING (product_id) WHERE position <= 10"""
)

STORE_REVENUE_ANOMALIES = _q(
    f""", daily AS (
  SELECT store_id, CAST(sale_timestamp AS DATE) AS date, sum(net_amount) AS revenue FROM fact GROUP BY ALL
), days AS (
  SELECT store_id, CAST(unnest(generate_series(min(date), (SELECT max(date) FROM daily), INTERVAL 1 DAY)) AS DATE) AS date
  FROM daily GROUP BY store_id
), filled AS (
  SELECT store_id, date, CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue FROM days LEFT JOIN daily USING (store_id, date)
), cents AS (
  SELECT *, CAST(revenue * 100 AS HUGEINT) AS x FROM filled
), baseline AS (
  SELECT now.store_id, now.date, now.revenue, now.x, count(*) AS n, sum(old.revenue) AS total, CAST(sum(old.x) AS HUGEINT) AS s,
         CAST(sum(old.x * old.x) AS HUGEINT) AS q
  FROM cents now LEFT JOIN cents old ON old.store_id = now.store_id AND old.date BETWEEN now.date - 28 AND now.date - 1
  GROUP BY ALL
)
SELECT store_id, date, revenue, CASE WHEN n = 28 AND s IS NOT NULL THEN {half_up('total', '28')} END AS expected,
       coalesce(n = 28 AND (28 * x - s) * (28 * x - s) > 9 * (28 * q - s * s), false) AS anomaly
FROM baseline"""
)

_PANEL = f"""count(sale_id) AS sales, CAST(sum(quantity) AS BIGINT) AS units_sold, {msum('net_amount')} AS revenue, {msum('profit')} AS profit"""

DASHBOARD_REPORT = _q(
    f""", panels AS (
  SELECT 'kpi' AS panel, NULL AS label, NULL AS label2, {_PANEL} FROM sales_view
  UNION ALL SELECT 'day', CAST(date AS VARCHAR), NULL, {_PANEL} FROM sales_view GROUP BY date
  UNION ALL SELECT 'region', region, NULL, {_PANEL} FROM sales_view GROUP BY region
  UNION ALL SELECT 'category', category, NULL, {_PANEL} FROM sales_view GROUP BY category
  UNION ALL SELECT 'payment', payment_method, NULL, {_PANEL} FROM sales_view GROUP BY payment_method
  UNION ALL (SELECT 'product', product_name, category, {_PANEL} FROM sales_view GROUP BY product_name, category
             ORDER BY revenue DESC, product_name NULLS LAST, category NULLS LAST LIMIT 10)
  UNION ALL (SELECT 'store', store_name, region, {_PANEL} FROM sales_view GROUP BY store_name, region
             ORDER BY revenue DESC, store_name NULLS LAST, region NULLS LAST LIMIT 10)
)
SELECT *, {pct('profit', 'revenue')} AS margin_pct, {half_up('revenue', 'sales')} AS average_ticket,
       {pct('sales', "(SELECT sales FROM panels WHERE panel = 'kpi')")} AS share_pct
FROM panels"""
)

CUSTOMER_IDENTITY_GROUPS = LAYERS.replace("WITH\n", "WITH RECURSIVE\n", 1) + """, people AS (
  SELECT customer_id AS id, lower(email) AS email, lower(name) AS name, lower(city) AS city FROM c_silver WHERE valid
), links AS (
  SELECT a.id AS a, b.id AS b FROM people a JOIN people b ON a.email = b.email AND contains(a.email, '@')
  UNION SELECT a.id, b.id FROM people a JOIN people b ON a.name = b.name AND a.city = b.city AND a.name <> '' AND a.city <> ''
  UNION SELECT id, id FROM people
), reached AS (
  SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
), persons AS (
  SELECT a AS customer_id, min(b) AS person_id FROM reached GROUP BY a
)
SELECT customer_id, person_id, count(*) OVER (PARTITION BY person_id) AS ids FROM persons"""

ORACLE_SQL: dict[str, str] = {
    "bronze_feed_counts": BRONZE_FEED_COUNTS,
    "silver_customers": SILVER_CUSTOMERS,
    "silver_products": SILVER_PRODUCTS,
    "silver_stores": SILVER_STORES,
    "silver_sales": SILVER_SALES,
    "silver_sales_strict": SILVER_SALES_STRICT,
    "silver_census": SILVER_CENSUS,
    "gold_dim_customers": GOLD_DIM_CUSTOMERS,
    "gold_dim_products": GOLD_DIM_PRODUCTS,
    "gold_dim_stores": GOLD_DIM_STORES,
    "gold_dim_date": GOLD_DIM_DATE,
    "gold_fact_sales": GOLD_FACT_SALES,
    "gold_sales_daily": GOLD_SALES_DAILY,
    "gold_product_performance": GOLD_PRODUCT_PERFORMANCE,
    "gold_store_performance": GOLD_STORE_PERFORMANCE,
    "gold_customer_360": GOLD_CUSTOMER_360,
    "sales_analytics_view": SALES_ANALYTICS_VIEW,
    "dashboard_kpis": DASHBOARD_KPIS,
    "dashboard_slice": DASHBOARD_SLICE,
    "revenue_trend": REVENUE_TREND,
    "region_summary": REGION_SUMMARY,
    "category_summary": CATEGORY_SUMMARY,
    "top_products": TOP_PRODUCTS,
    "top_stores": TOP_STORES,
    "payment_share": PAYMENT_SHARE,
    "sales_totals": SALES_TOTALS,
    "revenue_by_region": REVENUE_BY_REGION,
    "top_product_names": TOP_PRODUCT_NAMES,
    "monthly_region_category": MONTHLY_REGION_CATEGORY,
    "store_rank_in_region": STORE_RANK_IN_REGION,
    "monthly_revenue_growth": MONTHLY_REVENUE_GROWTH,
    "running_store_revenue": RUNNING_STORE_REVENUE,
    "hourly_weekday_profile": HOURLY_WEEKDAY_PROFILE,
    "brand_margin": BRAND_MARGIN,
    "loss_making_sales": LOSS_MAKING_SALES,
    "customer_state_summary": CUSTOMER_STATE_SUMMARY,
    "discount_by_payment": DISCOUNT_BY_PAYMENT,
    "customer_cohort_revenue": CUSTOMER_COHORT_REVENUE,
    "top_customers_per_state": TOP_CUSTOMERS_PER_STATE,
    "validation_totals": VALIDATION_TOTALS,
    "rejection_rate": REJECTION_RATE,
    "reconcile_layers": RECONCILE_LAYERS,
    "layer_census": LAYER_CENSUS,
    "duplicate_sale_keys": DUPLICATE_SALE_KEYS,
    "duplicate_key_count": DUPLICATE_KEY_COUNT,
    "quarantine_reason_counts": QUARANTINE_REASON_COUNTS,
    "quarantine_by_file": QUARANTINE_BY_FILE,
    "late_arriving_sales": LATE_ARRIVING_SALES,
    "orphan_counts": ORPHAN_COUNTS,
    "rule_violations": RULE_VIOLATIONS,
    "fact_freshness": FACT_FRESHNESS,
    "trace_sale": TRACE_SALE,
    "sales_by_id_range": SALES_BY_ID_RANGE,
    "sale_lookup": SALE_LOOKUP,
    "table_preview": TABLE_PREVIEW,
    "product_price_changes": PRODUCT_PRICE_CHANGES,
    "monthly_repeat_customers": MONTHLY_REPEAT_CUSTOMERS,
    "discount_depth_by_category": DISCOUNT_DEPTH_BY_CATEGORY,
    "monthly_rejection_trend": MONTHLY_REJECTION_TREND,
    "column_completeness": COLUMN_COMPLETENESS,
    "relational_load_constrained": RELATIONAL_LOAD_CONSTRAINED,
    "store_revenue_vs_target": STORE_REVENUE_VS_TARGET,
    "store_revenue_anomalies": STORE_REVENUE_ANOMALIES,
    "sales_at_day_cost": SALES_AT_DAY_COST,
    "profit_change_drivers": PROFIT_CHANGE_DRIVERS,
    "customer_rfm_scores": CUSTOMER_RFM_SCORES,
    "also_bought_products": ALSO_BOUGHT_PRODUCTS,
    "customer_identity_groups": CUSTOMER_IDENTITY_GROUPS,
    "dashboard_report": DASHBOARD_REPORT,
}
