SELECT order_id, customer_id,
       CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS order_date,
       CASE WHEN regexp_full_match(total_amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(total_amount AS DECIMAL(18,2)) END AS total_amount,
       upper(trim(currency)) AS currency, _source_file, _record_hash
FROM (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY _record_hash ORDER BY _ingestion_timestamp, _source_file) AS rn
        FROM (SELECT *, source_file AS _source_file, timezone('UTC', landed_at) AS _ingestion_timestamp,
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
              FROM sales_orders)) WHERE rn = 1)
WHERE NOT (regexp_full_match(total_amount, '-?[0-9]+(\.[0-9]+)?')
           AND TRY_CAST(total_amount AS DECIMAL(18,2)) IS NOT NULL
           AND TRY_CAST(total_amount AS DECIMAL(18,2)) >= 0)
   OR total_amount IS NULL
