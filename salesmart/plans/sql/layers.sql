-- Warehouse layers over the landing tables, as DuckDB common table expressions.
-- Parameters: as_of 2026-06-15, first batch 'B1', update batch 'B2', calendar 2024-01-01 to 2027-12-31.
WITH
-- Bronze order lines: lineage, length-prefixed SHA-256 payload hash, earliest copy per hash.
bronze_tx_all AS (
  SELECT transaction_id, order_id, transaction_date, customer_id, product_id, quantity, unit_price,
         discount, tax, gross_amount, net_amount, currency, region_id, sales_rep_id,
         transaction_status, source_system,
         source_file AS _source_file,
         timezone('UTC', landed_at) AS _ingestion_timestamp,
         'ERP' AS _source_system,
         'B1' AS _batch_id,
         sha256(concat_ws('|',
           coalesce(length(transaction_id) || ':' || transaction_id, '-'),
           coalesce(length(order_id) || ':' || order_id, '-'),
           coalesce(length(transaction_date) || ':' || transaction_date, '-'),
           coalesce(length(customer_id) || ':' || customer_id, '-'),
           coalesce(length(product_id) || ':' || product_id, '-'),
           coalesce(length(quantity) || ':' || quantity, '-'),
           coalesce(length(unit_price) || ':' || unit_price, '-'),
           coalesce(length(discount) || ':' || discount, '-'),
           coalesce(length(tax) || ':' || tax, '-'),
           coalesce(length(gross_amount) || ':' || gross_amount, '-'),
           coalesce(length(net_amount) || ':' || net_amount, '-'),
           coalesce(length(currency) || ':' || currency, '-'),
           coalesce(length(region_id) || ':' || region_id, '-'),
           coalesce(length(sales_rep_id) || ':' || sales_rep_id, '-'),
           coalesce(length(transaction_status) || ':' || transaction_status, '-'),
           coalesce(length(source_system) || ':' || source_system, '-'))) AS _record_hash,
         CASE WHEN regexp_matches(source_file, 'dt=[0-9]{4}-[0-9]{2}-[0-9]{2}(/|$)')
              THEN TRY_CAST(regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 1) AS DATE)
         END AS dt
  FROM sales_transactions
),
bronze_tx AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY _record_hash ORDER BY _ingestion_timestamp, _source_file) AS rn
    FROM bronze_tx_all) WHERE rn = 1
),
-- Bronze customers: master export (B1) plus new payloads of the change feed (B2).
cust_landed AS (
  SELECT *, timezone('UTC', landed_at) AS _ingestion_timestamp,
         sha256(concat_ws('|',
           coalesce(length(customer_id) || ':' || customer_id, '-'),
           coalesce(length(customer_name) || ':' || customer_name, '-'),
           coalesce(length(customer_type) || ':' || customer_type, '-'),
           coalesce(length(customer_segment) || ':' || customer_segment, '-'),
           coalesce(length(country) || ':' || country, '-'),
           coalesce(length(state) || ':' || state, '-'),
           coalesce(length(city) || ':' || city, '-'),
           coalesce(length(region) || ':' || region, '-'),
           coalesce(length(industry) || ':' || industry, '-'),
           coalesce(length(sales_rep_id) || ':' || sales_rep_id, '-'),
           coalesce(length(customer_status) || ':' || customer_status, '-'),
           coalesce(length(created_date) || ':' || created_date, '-'),
           coalesce(length(updated_date) || ':' || updated_date, '-'))) AS _record_hash
  FROM (SELECT *, 'B1' AS _batch_id FROM customer_master
        UNION ALL BY NAME
        SELECT *, 'B2' AS _batch_id FROM customer_updates)
),
bronze_cust_master AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY _record_hash ORDER BY _ingestion_timestamp, source_file) AS rn
    FROM cust_landed WHERE _batch_id = 'B1') WHERE rn = 1
),
bronze_cust_updates AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY _record_hash ORDER BY _ingestion_timestamp, source_file) AS rn
    FROM cust_landed WHERE _batch_id = 'B2') WHERE rn = 1
),
bronze_cust AS (
  SELECT *, false AS _in_master FROM bronze_cust_master
  UNION ALL
  SELECT *, _record_hash IN (SELECT _record_hash FROM bronze_cust_master) AS _in_master
  FROM bronze_cust_updates
),
cust_typed AS (
  SELECT customer_id,
         trim(customer_name) AS customer_name,
         array_to_string(list_transform(string_split(lower(trim(customer_type)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS customer_type,
         array_to_string(list_transform(string_split(lower(trim(customer_segment)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS customer_segment,
         trim(country) AS country, trim(state) AS state, trim(city) AS city,
         region, industry, sales_rep_id,
         upper(trim(customer_status)) AS customer_status,
         CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(created_date AS DATE) END AS created_date,
         CASE WHEN regexp_full_match(updated_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(updated_date AS DATE) END AS updated_date,
         _ingestion_timestamp, _record_hash, _batch_id, _in_master
  FROM bronze_cust
),
silver_customer AS (
  SELECT * EXCLUDE (rn, _ingestion_timestamp, _record_hash, _batch_id, _in_master) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
             ORDER BY updated_date DESC NULLS LAST, _ingestion_timestamp DESC, _record_hash DESC) AS rn
    FROM cust_typed WHERE NOT _in_master) WHERE rn = 1
),
silver_customer_master AS (
  SELECT * EXCLUDE (rn, _ingestion_timestamp, _record_hash, _batch_id, _in_master) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
             ORDER BY updated_date DESC NULLS LAST, _ingestion_timestamp DESC, _record_hash DESC) AS rn
    FROM cust_typed WHERE _batch_id = 'B1') WHERE rn = 1
),
silver_customer_changes AS (
  SELECT * EXCLUDE (rn, _ingestion_timestamp, _record_hash, _batch_id, _in_master) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
             ORDER BY updated_date DESC NULLS LAST, _ingestion_timestamp DESC, _record_hash DESC) AS rn
    FROM cust_typed WHERE _batch_id = 'B2') WHERE rn = 1
),
-- Silver products.
prod_bronze AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY _record_hash ORDER BY _ingestion_timestamp, source_file) AS rn
    FROM (SELECT *, timezone('UTC', landed_at) AS _ingestion_timestamp,
                 sha256(concat_ws('|',
                   coalesce(length(product_id) || ':' || product_id, '-'),
                   coalesce(length(product_name) || ':' || product_name, '-'),
                   coalesce(length(product_category) || ':' || product_category, '-'),
                   coalesce(length(product_subcategory) || ':' || product_subcategory, '-'),
                   coalesce(length(brand) || ':' || brand, '-'),
                   coalesce(length(unit_price) || ':' || unit_price, '-'),
                   coalesce(length(cost) || ':' || cost, '-'),
                   coalesce(length(product_status) || ':' || product_status, '-'),
                   coalesce(length(effective_date) || ':' || effective_date, '-'),
                   coalesce(length(updated_date) || ':' || updated_date, '-'))) AS _record_hash
          FROM product_master)) WHERE rn = 1
),
silver_product AS (
  SELECT * EXCLUDE (rn, _ingestion_timestamp, _record_hash) FROM (
    SELECT product_id, trim(product_name) AS product_name, trim(product_category) AS product_category,
           trim(product_subcategory) AS product_subcategory, trim(brand) AS brand,
           CASE WHEN regexp_full_match(unit_price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(unit_price AS DECIMAL(18,2)) END AS unit_price,
           CASE WHEN regexp_full_match(cost, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(cost AS DECIMAL(18,2)) END AS cost,
           upper(trim(product_status)) AS product_status,
           CASE WHEN regexp_full_match(effective_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(effective_date AS DATE) END AS effective_date,
           CASE WHEN regexp_full_match(updated_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(updated_date AS DATE) END AS updated_date,
           _ingestion_timestamp, _record_hash,
           row_number() OVER (PARTITION BY product_id
             ORDER BY CASE WHEN regexp_full_match(updated_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(updated_date AS DATE) END DESC NULLS LAST,
                      _ingestion_timestamp DESC, _record_hash DESC) AS rn
    FROM prod_bronze) WHERE rn = 1
),
-- Silver exchange rates and their validity intervals.
fx_typed AS (
  SELECT upper(trim(currency_code)) AS currency_code, currency_name,
         CASE WHEN regexp_full_match(exchange_rate_to_usd, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(exchange_rate_to_usd AS DECIMAL(18,6)) END AS exchange_rate_to_usd,
         CASE WHEN regexp_full_match(effective_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(effective_date AS DATE) END AS effective_date,
         timezone('UTC', landed_at) AS _ingestion_timestamp
  FROM (SELECT DISTINCT currency_code, currency_name, exchange_rate_to_usd, effective_date, landed_at FROM fx_rates)
),
silver_exchange_rate AS (
  SELECT currency_code, currency_name, exchange_rate_to_usd, effective_date FROM (
    SELECT *, row_number() OVER (PARTITION BY currency_code, effective_date
             ORDER BY _ingestion_timestamp DESC, exchange_rate_to_usd DESC, currency_name DESC) AS rn
    FROM fx_typed
    WHERE exchange_rate_to_usd IS NOT NULL AND exchange_rate_to_usd > 0 AND effective_date IS NOT NULL)
  WHERE rn = 1
),
fx_intervals AS (
  SELECT currency_code, exchange_rate_to_usd AS rate, effective_date AS valid_from,
         lead(effective_date) OVER (PARTITION BY currency_code ORDER BY effective_date) AS valid_until
  FROM silver_exchange_rate
),
-- Typed, normalised order lines and their rule failures.
tx_typed AS (
  SELECT transaction_id, order_id,
         CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(transaction_date AS DATE) END AS transaction_date,
         customer_id, product_id,
         CASE WHEN regexp_full_match(quantity, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(quantity AS DOUBLE) END AS quantity,
         CASE WHEN regexp_full_match(unit_price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(unit_price AS DECIMAL(18,2)) END AS unit_price,
         CASE WHEN regexp_full_match(discount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(discount AS DECIMAL(18,2)) END AS discount,
         CASE WHEN regexp_full_match(tax, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(tax AS DECIMAL(18,2)) END AS tax,
         CASE WHEN regexp_full_match(gross_amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(gross_amount AS DECIMAL(18,2)) END AS gross_amount,
         CASE WHEN regexp_full_match(net_amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(net_amount AS DECIMAL(18,2)) END AS net_amount,
         upper(trim(currency)) AS currency,
         region_id, sales_rep_id,
         CASE WHEN upper(regexp_replace(trim(transaction_status), '\s+', ' ', 'g')) = 'SHIPPED' THEN 'COMPLETED'
              ELSE upper(regexp_replace(trim(transaction_status), '\s+', ' ', 'g')) END AS transaction_status,
         source_system, _source_file, _ingestion_timestamp, _record_hash,
         to_json({'transaction_id': transaction_id, 'order_id': order_id, 'transaction_date': transaction_date,
                  'customer_id': customer_id, 'product_id': product_id, 'quantity': quantity,
                  'unit_price': unit_price, 'discount': discount, 'tax': tax, 'gross_amount': gross_amount,
                  'net_amount': net_amount, 'currency': currency, 'region_id': region_id,
                  'sales_rep_id': sales_rep_id, 'transaction_status': transaction_status,
                  'source_system': source_system}) AS _raw_json
  FROM bronze_tx
),
tx_flagged AS (
  SELECT t.*,
         list_filter([
           CASE WHEN t.transaction_id IS NULL THEN 'DQ_001' END,
           CASE WHEN t.customer_id IS NULL THEN 'DQ_002' END,
           CASE WHEN t.product_id IS NULL THEN 'DQ_003' END,
           CASE WHEN t.transaction_date IS NULL THEN 'DQ_004' END,
           CASE WHEN t.net_amount IS NULL THEN 'DQ_005' END,
           CASE WHEN t.quantity < 0 THEN 'DQ_006' END,
           CASE WHEN t.net_amount < 0 THEN 'DQ_007' END,
           CASE WHEN t.transaction_date > DATE '2026-06-15' THEN 'DQ_008' END,
           CASE WHEN t.currency IS NULL OR t.currency NOT IN ('USD', 'EUR', 'GBP', 'CAD', 'INR', 'MXN') THEN 'DQ_009' END,
           CASE WHEN t.transaction_status IS NULL OR t.transaction_status NOT IN ('COMPLETED', 'RETURNED') THEN 'DQ_010' END,
           CASE WHEN kc.customer_id IS NULL THEN 'DQ_012' END,
           CASE WHEN kp.product_id IS NULL THEN 'DQ_011' END
         ], lambda x: x IS NOT NULL) AS _errors
  FROM tx_typed t
  LEFT JOIN (SELECT DISTINCT customer_id FROM silver_customer) kc ON t.customer_id = kc.customer_id
  LEFT JOIN (SELECT DISTINCT product_id FROM silver_product) kp ON t.product_id = kp.product_id
),
-- Silver order lines: valid, earliest copy per id, in USD at the rate in force.
tx_kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
             ORDER BY _ingestion_timestamp, _source_file, _record_hash) AS rn
    FROM tx_flagged WHERE len(_errors) = 0) WHERE rn = 1
),
silver_tx AS (
  SELECT k.transaction_id, k.order_id, k.transaction_date, k.customer_id, k.product_id, k.quantity,
         k.unit_price, k.discount, k.tax, k.gross_amount, k.net_amount, k.currency, k.region_id,
         k.sales_rep_id,
         CASE k.transaction_status WHEN 'COMPLETED' THEN 'Completed' WHEN 'RETURNED' THEN 'Returned'
              ELSE k.transaction_status END AS transaction_status,
         k.source_system,
         CAST(coalesce(f.rate, 1) AS DECIMAL(18,6)) AS fx_rate,
         CAST(round(k.gross_amount * CAST(coalesce(f.rate, 1) AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS gross_amount_usd,
         CAST(round(k.discount * CAST(coalesce(f.rate, 1) AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS discount_usd,
         CAST(round(k.tax * CAST(coalesce(f.rate, 1) AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS tax_usd,
         CAST(round(k.net_amount * CAST(coalesce(f.rate, 1) AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS net_sales_usd,
         k._source_file, k._record_hash
  FROM tx_kept k
  LEFT JOIN fx_intervals f
    ON k.currency = f.currency_code AND f.valid_from <= k.transaction_date
   AND (f.valid_until IS NULL OR k.transaction_date < f.valid_until)
),
quarantine AS (
  SELECT _raw_json AS record_data, _errors AS error_reason, 'ERP' AS source_system, 'B1' AS batch_id,
         _ingestion_timestamp AS ingestion_timestamp, _source_file AS source_file, _record_hash
  FROM tx_flagged WHERE len(_errors) > 0
),
superseded AS (
  SELECT * FROM tx_flagged
  WHERE len(_errors) = 0 AND _record_hash NOT IN (SELECT _record_hash FROM silver_tx)
),
-- Gold dimensions.
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
         CAST(d AS DATE) AS calendar_date, day(d) AS day, dayname(d) AS day_name,
         isodow(d) AS day_of_week, weekofyear(d) AS week, month(d) AS month,
         monthname(d) AS month_name, quarter(d) AS quarter, year(d) AS year,
         strftime(d, '%Y-%m') AS year_month, isodow(d) >= 6 AS is_weekend,
         month(d - INTERVAL 3 MONTH) AS fiscal_month, quarter(d - INTERVAL 3 MONTH) AS fiscal_quarter,
         year(d - INTERVAL 3 MONTH) AS fiscal_year
  FROM (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2027-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
),
dim_region AS (
  SELECT CAST(regexp_extract(region_id, '([0-9]+)$', 1) AS BIGINT) AS region_key,
         region_id, region_name, country, state, territory
  FROM (SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY landed_at DESC,
          sha256(concat_ws('|',
            coalesce(length(region_id) || ':' || region_id, '-'),
            coalesce(length(region_name) || ':' || region_name, '-'),
            coalesce(length(country) || ':' || country, '-'),
            coalesce(length(state) || ':' || state, '-'),
            coalesce(length(territory) || ':' || territory, '-'))) DESC) AS rn
        FROM sales_regions) WHERE rn = 1
),
dim_sales_rep AS (
  SELECT CAST(regexp_extract(sales_rep_id, '([0-9]+)$', 1) AS BIGINT) AS sales_rep_key,
         sales_rep_id, sales_rep_name, region_id, sales_rep_email, hire_date, status
  FROM (SELECT sales_rep_id, sales_rep_name, region_id, sales_rep_email, status,
               CASE WHEN regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(hire_date AS DATE) END AS hire_date,
               row_number() OVER (PARTITION BY sales_rep_id ORDER BY
                 CASE WHEN regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(hire_date AS DATE) END DESC NULLS LAST,
                 landed_at DESC,
                 sha256(concat_ws('|',
                   coalesce(length(sales_rep_id) || ':' || sales_rep_id, '-'),
                   coalesce(length(sales_rep_name) || ':' || sales_rep_name, '-'),
                   coalesce(length(region_id) || ':' || region_id, '-'),
                   coalesce(length(sales_rep_email) || ':' || sales_rep_email, '-'),
                   coalesce(length(hire_date) || ':' || hire_date, '-'),
                   coalesce(length(status) || ':' || status, '-'))) DESC) AS rn
        FROM sales_reps) WHERE rn = 1
),
dim_customer_initial AS (
  SELECT CAST(regexp_extract(customer_id, '([0-9]+)$', 1) AS BIGINT) AS customer_key, *,
         coalesce(created_date, updated_date, DATE '2026-06-15') AS effective_start_date,
         CAST(NULL AS DATE) AS effective_end_date, true AS is_current
  FROM silver_customer_master
),
cust_changes AS (
  SELECT s.*, d.effective_start_date AS cur_start,
         CASE WHEN d.customer_key IS NULL THEN 'new'
              WHEN s.customer_name IS DISTINCT FROM d.customer_name
                OR s.customer_type IS DISTINCT FROM d.customer_type
                OR s.customer_segment IS DISTINCT FROM d.customer_segment
                OR s.country IS DISTINCT FROM d.country
                OR s.state IS DISTINCT FROM d.state
                OR s.city IS DISTINCT FROM d.city
                OR s.region IS DISTINCT FROM d.region
                OR s.industry IS DISTINCT FROM d.industry
                OR s.sales_rep_id IS DISTINCT FROM d.sales_rep_id
                OR s.customer_status IS DISTINCT FROM d.customer_status THEN 'changed'
              ELSE 'unchanged' END AS change_type,
         array_to_string(list_filter([
           CASE WHEN d.customer_key IS NOT NULL AND s.customer_name IS DISTINCT FROM d.customer_name THEN 'customer_name' END,
           CASE WHEN d.customer_key IS NOT NULL AND s.customer_type IS DISTINCT FROM d.customer_type THEN 'customer_type' END,
           CASE WHEN d.customer_key IS NOT NULL AND s.customer_segment IS DISTINCT FROM d.customer_segment THEN 'customer_segment' END,
           CASE WHEN d.customer_key IS NOT NULL AND s.country IS DISTINCT FROM d.country THEN 'country' END,
           CASE WHEN d.customer_key IS NOT NULL AND s.state IS DISTINCT FROM d.state THEN 'state' END,
           CASE WHEN d.customer_key IS NOT NULL AND s.city IS DISTINCT FROM d.city THEN 'city' END,
           CASE WHEN d.customer_key IS NOT NULL AND s.region IS DISTINCT FROM d.region THEN 'region' END,
           CASE WHEN d.customer_key IS NOT NULL AND s.industry IS DISTINCT FROM d.industry THEN 'industry' END,
           CASE WHEN d.customer_key IS NOT NULL AND s.sales_rep_id IS DISTINCT FROM d.sales_rep_id THEN 'sales_rep_id' END,
           CASE WHEN d.customer_key IS NOT NULL AND s.customer_status IS DISTINCT FROM d.customer_status THEN 'customer_status' END
         ], lambda x: x IS NOT NULL), ',') AS changed_columns
  FROM (SELECT CAST(regexp_extract(customer_id, '([0-9]+)$', 1) AS BIGINT) AS customer_key, *
        FROM silver_customer_changes) s
  LEFT JOIN dim_customer_initial d ON s.customer_key = d.customer_key AND d.is_current
),
cust_moves AS (
  SELECT *, CASE WHEN change_type = 'changed'
                 THEN greatest(coalesce(updated_date, DATE '2026-06-15'), cur_start)
                 ELSE coalesce(created_date, updated_date, DATE '2026-06-15') END AS move_date
  FROM cust_changes WHERE change_type IN ('new', 'changed')
),
dim_customer AS (
  SELECT i.customer_key, i.customer_id, i.customer_name, i.customer_type, i.customer_segment,
         i.country, i.state, i.city, i.region, i.industry, i.sales_rep_id, i.customer_status,
         i.created_date, i.updated_date, i.effective_start_date,
         CASE WHEN m.customer_key IS NOT NULL THEN m.move_date ELSE i.effective_end_date END AS effective_end_date,
         CASE WHEN m.customer_key IS NOT NULL THEN false ELSE i.is_current END AS is_current
  FROM dim_customer_initial i
  LEFT JOIN (SELECT customer_key, move_date FROM cust_moves WHERE change_type = 'changed') m
    ON i.customer_key = m.customer_key AND i.is_current
  UNION ALL
  SELECT customer_key, customer_id, customer_name, customer_type, customer_segment, country, state,
         city, region, industry, sales_rep_id, customer_status, created_date, updated_date,
         move_date, CAST(NULL AS DATE), true
  FROM cust_moves
),
dim_product AS (
  SELECT CAST(regexp_extract(product_id, '([0-9]+)$', 1) AS BIGINT) AS product_key, *,
         coalesce(effective_date, updated_date, DATE '2026-06-15') AS effective_start_date,
         CAST(NULL AS DATE) AS effective_end_date, true AS is_current
  FROM silver_product
),
product_first AS (
  SELECT product_id, any_value(product_key) AS product_key,
         arg_min(cost, effective_start_date) AS first_cost
  FROM dim_product GROUP BY product_id
),
-- Gold fact: point-in-time matches and the first failing check of unmatched lines.
fact_cand AS (
  SELECT s.*,
         CAST(year(s.transaction_date) * 10000 + month(s.transaction_date) * 100 + day(s.transaction_date) AS INTEGER) AS date_key,
         dd.date_key AS dk, c.customer_key, c.customer_id AS cid, pf.product_key,
         coalesce(pv.cost, pf.first_cost) AS cost, r.region_key, r.region_id AS rid,
         sr.sales_rep_key, sr.sales_rep_id AS sid
  FROM silver_tx s
  LEFT JOIN dim_date dd
    ON dd.date_key = CAST(year(s.transaction_date) * 10000 + month(s.transaction_date) * 100 + day(s.transaction_date) AS INTEGER)
  LEFT JOIN dim_customer c
    ON c.customer_id = s.customer_id AND c.effective_start_date <= s.transaction_date
   AND (c.effective_end_date IS NULL OR s.transaction_date < c.effective_end_date)
  LEFT JOIN dim_product pv
    ON pv.product_id = s.product_id AND pv.effective_start_date <= s.transaction_date
   AND (pv.effective_end_date IS NULL OR s.transaction_date < pv.effective_end_date)
  LEFT JOIN product_first pf ON pf.product_id = s.product_id
  LEFT JOIN dim_region r ON r.region_id = s.region_id
  LEFT JOIN dim_sales_rep sr ON sr.sales_rep_id = s.sales_rep_id
),
fact AS (
  SELECT transaction_id AS sales_key, transaction_id, order_id, date_key, customer_key, product_key,
         region_key, sales_rep_key, quantity, gross_amount_usd, discount_usd, tax_usd,
         net_sales_usd AS net_sales,
         CAST(round(CAST(quantity AS DECIMAL(20,6)) * cost, 2) AS DECIMAL(18,2)) AS cost_amount,
         CAST(round(net_sales_usd - CAST(quantity AS DECIMAL(20,6)) * cost, 2) AS DECIMAL(18,2)) AS profit_amount,
         currency, fx_rate, transaction_status, transaction_date
  FROM fact_cand
  WHERE dk IS NOT NULL AND cid IS NOT NULL AND rid IS NOT NULL AND sid IS NOT NULL
),
fact_unmatched AS (
  SELECT transaction_id, transaction_date, customer_id, region_id, sales_rep_id,
         CASE WHEN dk IS NULL THEN 'DATE' WHEN cid IS NULL THEN 'CUSTOMER'
              WHEN rid IS NULL THEN 'REGION' ELSE 'REP' END AS reason
  FROM fact_cand
  WHERE dk IS NULL OR cid IS NULL OR rid IS NULL OR sid IS NULL
),
enriched AS (
  SELECT f.sales_key, f.order_id, f.date_key, f.customer_key, f.product_key, f.region_key,
         f.quantity, f.gross_amount_usd, f.net_sales, f.profit_amount, f.transaction_status,
         f.transaction_date, dd.calendar_date, dd.year, dd.month, dd.year_month, r.region_name,
         p.product_name, p.product_category, p.product_subcategory, c.customer_name,
         c.customer_segment, c.customer_type, c.country, c.customer_status
  FROM fact f
  JOIN dim_date dd ON dd.date_key = f.date_key
  LEFT JOIN dim_region r ON r.region_key = f.region_key
  JOIN (SELECT * FROM dim_product WHERE is_current) p ON p.product_key = f.product_key
  JOIN (SELECT * FROM dim_customer WHERE is_current) c ON c.customer_key = f.customer_key
),
-- Marts.
cm_groups AS (
  SELECT customer_key, year_month, region_name, customer_segment, customer_type, country,
         CAST(sum(net_sales) AS DECIMAL(18,2)) AS revenue_usd,
         CAST(sum(profit_amount) AS DECIMAL(18,2)) AS profit_usd,
         CAST(sum(quantity) AS DOUBLE) AS units_sold,
         CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
         CAST(count(*) AS BIGINT) AS line_items,
         min(transaction_date) AS first_in_group
  FROM enriched
  GROUP BY customer_key, year_month, region_name, customer_segment, customer_type, country
),
mart_customer_monthly AS (
  SELECT g.customer_key, g.year_month, g.region_name, g.customer_segment, g.customer_type, g.country,
         g.revenue_usd, g.profit_usd, g.units_sold, g.orders, g.line_items,
         f.first_purchase_date,
         g.year_month = strftime(f.first_purchase_date, '%Y-%m') AS is_new_customer
  FROM cm_groups g
  JOIN (SELECT customer_key, min(first_in_group) AS first_purchase_date FROM cm_groups GROUP BY customer_key) f
    ON f.customer_key = g.customer_key
),
mart_customer_segmentation AS (
  SELECT p.customer_key, c.customer_name, p.lifetime_revenue, p.orders,
         CASE WHEN p.lifetime_revenue > 100000 THEN 'High Value'
              WHEN p.lifetime_revenue > 25000 THEN 'Medium Value'
              ELSE 'Low Value' END AS customer_segment_value
  FROM (SELECT customer_key, CAST(sum(net_sales) AS DECIMAL(18,2)) AS lifetime_revenue,
               CAST(count(DISTINCT order_id) AS BIGINT) AS orders
        FROM fact GROUP BY customer_key) p
  LEFT JOIN (SELECT customer_key, customer_name FROM dim_customer WHERE is_current) c
    ON c.customer_key = p.customer_key
),
mart_budget_monthly AS (
  SELECT year_month, CAST(count(*) AS BIGINT) AS budget_days,
         CAST(count(*) * 60000 AS DECIMAL(18,2)) AS budget_usd
  FROM dim_date WHERE calendar_date <= DATE '2026-06-15' GROUP BY year_month
),
-- Order headers: typed, one per payload, the last landed one per order.
orders_typed AS (
  SELECT order_id, customer_id,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS order_date,
         upper(trim(order_status)) AS order_status,
         CASE WHEN regexp_full_match(total_amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(total_amount AS DECIMAL(18,2)) END AS total_amount,
         upper(trim(currency)) AS currency, region_id, sales_rep_id, source_system,
         source_file AS _source_file, timezone('UTC', landed_at) AS _ingestion_timestamp,
         sha256(concat_ws('|',
           coalesce(length(order_id) || ':' || order_id, '-'),
           coalesce(length(customer_id) || ':' || customer_id, '-'),
           coalesce(length(order_date) || ':' || order_date, '-'),
           coalesce(length(order_status) || ':' || order_status, '-'),
           coalesce(length(total_amount) || ':' || total_amount, '-'),
           coalesce(length(currency) || ':' || currency, '-'),
           coalesce(length(region_id) || ':' || region_id, '-'),
           coalesce(length(sales_rep_id) || ':' || sales_rep_id, '-'),
           coalesce(length(source_system) || ':' || source_system, '-'))) AS _record_hash
  FROM sales_orders
),
orders_bronze AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY _record_hash ORDER BY _ingestion_timestamp, _source_file) AS rn
    FROM orders_typed) WHERE rn = 1
),
orders_kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
             ORDER BY _ingestion_timestamp DESC, _source_file DESC, _record_hash DESC) AS rn
    FROM orders_bronze WHERE total_amount IS NOT NULL AND total_amount >= 0) WHERE rn = 1
)
