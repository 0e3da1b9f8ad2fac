, product_landed AS (
  SELECT product_id, CASE WHEN regexp_full_match(cost, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(cost AS DECIMAL(18,2)) END AS cost,
         coalesce(CASE WHEN regexp_full_match(updated_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(updated_date AS DATE) END,
                  CASE WHEN regexp_full_match(effective_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(effective_date AS DATE) END) AS valid_from,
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
  FROM (FROM product_master UNION ALL BY NAME FROM product_updates)
),
product_first_landed AS (
  SELECT product_id, cost, valid_from, _record_hash, min(landed_at) AS landed_at
  FROM product_landed GROUP BY ALL
),
product_days AS (
  SELECT product_id, valid_from, arg_max(cost, {'landed_at': landed_at, 'hash': _record_hash}) AS cost
  FROM product_first_landed WHERE cost IS NOT NULL AND valid_from IS NOT NULL
  GROUP BY product_id, valid_from
),
product_changes AS (
  SELECT *, lag(cost) OVER (PARTITION BY product_id ORDER BY valid_from) AS previous_cost FROM product_days
),
cost_periods AS (
  SELECT product_id, cost, valid_from,
         lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to, previous_cost
  FROM product_changes WHERE previous_cost IS DISTINCT FROM cost
)
SELECT product_id, cost, valid_from, valid_to, previous_cost,
       CAST(round(CAST(100 * (cost - previous_cost) AS DOUBLE) / nullif(previous_cost, 0), 2) AS DOUBLE) AS change_pct
FROM cost_periods
