, updates_typed AS (
  SELECT product_id, trim(product_name) AS product_name, trim(product_category) AS product_category,
         trim(product_subcategory) AS product_subcategory, trim(brand) AS brand,
         CASE WHEN regexp_full_match(unit_price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(unit_price AS DECIMAL(18,2)) END AS unit_price,
         CASE WHEN regexp_full_match(cost, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(cost AS DECIMAL(18,2)) END AS cost,
         upper(trim(product_status)) AS product_status,
         CASE WHEN regexp_full_match(effective_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(effective_date AS DATE) END AS effective_date,
         CASE WHEN regexp_full_match(updated_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(updated_date AS DATE) END AS updated_date,
         landed_at,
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
  FROM product_updates
),
updates_landed AS (SELECT * EXCLUDE (landed_at), min(landed_at) AS landed_at FROM updates_typed GROUP BY ALL),
updates AS (
  SELECT * FROM updates_landed
  QUALIFY row_number() OVER (PARTITION BY product_id
                             ORDER BY updated_date DESC NULLS LAST, landed_at DESC, _record_hash DESC) = 1
),
moves AS (
  SELECT u.*, d.product_id IS NOT NULL AS changed,
         CASE WHEN d.product_id IS NULL THEN coalesce(u.effective_date, u.updated_date, DATE '2026-06-15')
              ELSE greatest(coalesce(u.updated_date, DATE '2026-06-15'), d.effective_start_date) END AS starts
  FROM updates u LEFT JOIN dim_product d ON d.product_id = u.product_id
  WHERE d.product_id IS NULL
     OR (u.product_name, u.product_category, u.product_subcategory, u.brand, u.unit_price, u.cost, u.product_status)
        IS DISTINCT FROM
        (d.product_name, d.product_category, d.product_subcategory, d.brand, d.unit_price, d.cost, d.product_status)
)
SELECT d.* EXCLUDE (effective_end_date, is_current), m.starts AS effective_end_date, m.starts IS NULL AS is_current
FROM dim_product d LEFT JOIN moves m ON m.product_id = d.product_id AND m.changed
UNION ALL
SELECT CAST(regexp_extract(product_id, '([0-9]+)$', 1) AS BIGINT), product_id, product_name, product_category, product_subcategory, brand, unit_price, cost, product_status, effective_date, updated_date,
       starts, NULL, true
FROM moves
