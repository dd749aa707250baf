-- Silver and gold layers over the four feed tables, for DuckDB.
-- Each query file is appended to this chain of common table expressions.
WITH
c_clean AS (
  SELECT CAST(customer_id AS BIGINT) AS customer_id,
         trim(name, ' ') AS name,
         lower(trim(email, ' ')) AS email,
         trim(city, ' ') AS city,
         upper(trim(state, ' ')) AS state,
         CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
              THEN CAST(try_cast(created_at AS TIMESTAMP) AS DATE) END AS created_at,
         source_file, landed_at
  FROM customer_feed
),
c_silver AS (
  SELECT * EXCLUDE (rn),
         coalesce(customer_id IS NOT NULL AND name IS NOT NULL AND email IS NOT NULL
                  AND regexp_full_match(state, '[A-Z]{2}'), false) AS valid
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC,
               name ASC NULLS LAST, email ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST,
               created_at ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
        FROM c_clean)
  WHERE rn = 1
),
p_clean AS (
  SELECT CAST(product_id AS BIGINT) AS product_id,
         trim(product_name, ' ') AS product_name,
         trim(category, ' ') AS category,
         trim(brand, ' ') AS brand,
         CASE WHEN NOT isnan(cost) THEN try_cast(CAST(cost AS VARCHAR) AS DECIMAL(10,2)) END AS cost,
         CASE WHEN NOT isnan(price) THEN try_cast(CAST(price AS VARCHAR) AS DECIMAL(10,2)) END AS price,
         CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
              THEN CAST(try_cast(created_at AS TIMESTAMP) AS DATE) END AS created_at,
         source_file, landed_at
  FROM product_feed
),
p_silver AS (
  SELECT * EXCLUDE (rn),
         coalesce(product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
                  AND brand IS NOT NULL AND cost IS NOT NULL AND price IS NOT NULL
                  AND product_name <> '' AND cost > 0 AND price > cost, false) AS valid
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY landed_at DESC,
               product_name ASC NULLS LAST, category ASC NULLS LAST, brand ASC NULLS LAST,
               cost ASC NULLS LAST, price ASC NULLS LAST, created_at ASC NULLS LAST,
               source_file ASC NULLS LAST) AS rn
        FROM p_clean)
  WHERE rn = 1
),
st_clean AS (
  SELECT CAST(store_id AS BIGINT) AS store_id,
         trim(store_name, ' ') AS store_name,
         trim(city, ' ') AS city,
         upper(trim(state, ' ')) AS state,
         trim(region, ' ') AS region,
         source_file, landed_at
  FROM store_feed
),
st_silver AS (
  SELECT * EXCLUDE (rn),
         coalesce(store_id IS NOT NULL AND store_name IS NOT NULL AND store_name <> ''
                  AND city IS NOT NULL AND city <> '' AND regexp_full_match(state, '[A-Z]{2}')
                  AND region IN ('Norte', 'Nordeste', 'Centro-Oeste', 'Sudeste', 'Sul'), false) AS valid
  FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY landed_at DESC,
               store_name ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST,
               region ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
        FROM st_clean)
  WHERE rn = 1
),
s_clean AS (
  SELECT CAST(sale_id AS BIGINT) AS sale_id,
         CAST(customer_id AS BIGINT) AS customer_id,
         CAST(product_id AS BIGINT) AS product_id,
         CAST(store_id AS BIGINT) AS store_id,
         CAST(quantity AS INTEGER) AS quantity,
         CASE WHEN NOT isnan(unit_price) THEN try_cast(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) END AS unit_price,
         CASE WHEN NOT isnan(discount) THEN try_cast(CAST(discount AS VARCHAR) AS DECIMAL(10,2)) END AS discount,
         trim(payment_method, ' ') AS payment_method,
         CASE WHEN regexp_full_match(sale_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN try_cast(replace(sale_timestamp, 'T', ' ') AS TIMESTAMP) END AS sale_timestamp,
         source_file, landed_at
  FROM sale_feed
),
s_surv AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY landed_at DESC,
               customer_id ASC NULLS LAST, product_id ASC NULLS LAST, store_id ASC NULLS LAST,
               quantity ASC NULLS LAST, unit_price ASC NULLS LAST, discount ASC NULLS LAST,
               payment_method ASC NULLS LAST, sale_timestamp ASC NULLS LAST,
               source_file ASC NULLS LAST) AS rn
        FROM s_clean)
  WHERE rn = 1
),
s_probe AS (
  SELECT s.*,
         EXISTS (SELECT 1 FROM c_silver c WHERE c.valid AND c.customer_id = s.customer_id) AS known_customer,
         EXISTS (SELECT 1 FROM p_silver p WHERE p.valid AND p.product_id = s.product_id) AS known_product,
         EXISTS (SELECT 1 FROM st_silver t WHERE t.valid AND t.store_id = s.store_id) AS known_store
  FROM s_surv s
),
s_label AS (
  SELECT *,
         CASE WHEN sale_id IS NULL THEN 'INVALID_SALE_ID'
              WHEN customer_id IS NULL THEN 'INVALID_CUSTOMER_ID'
              WHEN NOT known_customer THEN 'CUSTOMER_NOT_FOUND'
              WHEN product_id IS NULL THEN 'INVALID_PRODUCT_ID'
              WHEN NOT known_product THEN 'PRODUCT_NOT_FOUND'
              WHEN store_id IS NULL THEN 'INVALID_STORE_ID'
              WHEN NOT known_store THEN 'STORE_NOT_FOUND'
              WHEN quantity IS NULL OR quantity <= 0 THEN 'INVALID_QUANTITY'
              WHEN unit_price IS NULL OR unit_price <= 0 THEN 'INVALID_UNIT_PRICE'
              WHEN discount IS NULL OR discount < 0 THEN 'INVALID_DISCOUNT'
              WHEN sale_timestamp IS NULL THEN 'INVALID_TIMESTAMP'
         END AS validation_error
  FROM s_probe
),
fact AS (
  SELECT s.sale_id, s.customer_id, s.product_id, s.store_id,
         CAST(year(s.sale_timestamp) * 10000 + month(s.sale_timestamp) * 100 + day(s.sale_timestamp) AS INTEGER) AS date_id,
         s.quantity, s.unit_price, s.discount,
         CAST(s.quantity * s.unit_price AS DECIMAL(18,2)) AS gross_amount,
         CAST(s.quantity * s.unit_price - s.discount AS DECIMAL(18,2)) AS net_amount,
         CAST(s.quantity * p.cost AS DECIMAL(18,2)) AS total_cost,
         CAST(s.quantity * s.unit_price - s.discount - s.quantity * p.cost AS DECIMAL(18,2)) AS profit,
         s.payment_method, s.sale_timestamp
  FROM s_label s LEFT JOIN p_silver p ON p.valid AND p.product_id = s.product_id
  WHERE s.validation_error IS NULL
),
sales_view AS (
  SELECT f.sale_id, f.sale_timestamp, CAST(f.sale_timestamp AS DATE) AS date,
         CAST(year(f.sale_timestamp) AS INTEGER) AS year, CAST(month(f.sale_timestamp) AS INTEGER) AS month,
         CAST(day(f.sale_timestamp) AS INTEGER) AS day,
         c.customer_id, c.name AS customer_name, c.city, c.state,
         p.product_id, p.product_name, p.category, p.brand,
         t.store_id, t.store_name, t.region,
         f.quantity, f.unit_price, f.discount, f.gross_amount, f.net_amount, f.total_cost, f.profit,
         f.payment_method
  FROM fact f
  LEFT JOIN (SELECT * FROM c_silver WHERE valid) c ON c.customer_id = f.customer_id
  LEFT JOIN (SELECT * FROM p_silver WHERE valid) p ON p.product_id = f.product_id
  LEFT JOIN (SELECT * FROM st_silver WHERE valid) t ON t.store_id = f.store_id
)
