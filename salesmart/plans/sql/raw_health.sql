SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS distinct_ids,
       CAST(count(*) - count(DISTINCT transaction_id) AS BIGINT) AS duplicate_rows,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customers,
       CAST(count(*) FILTER (WHERE regexp_full_match(quantity, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(quantity AS DOUBLE) < 0) AS BIGINT) AS negative_quantity,
       CAST(count(*) FILTER (WHERE regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(transaction_date AS DATE) > DATE '2026-06-15') AS BIGINT) AS future_dates,
       CAST(count(*) FILTER (WHERE currency IS NULL OR currency NOT IN ('USD', 'EUR', 'GBP', 'CAD', 'INR', 'MXN')) AS BIGINT) AS invalid_currency,
       CAST(count(*) FILTER (WHERE transaction_status IS NULL OR transaction_status NOT IN ('Completed', 'Returned')) AS BIGINT) AS invalid_status
FROM bronze_tx
