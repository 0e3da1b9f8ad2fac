SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS distinct_ids,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customers,
       CAST(count(*) FILTER (WHERE net_amount IS NULL) AS BIGINT) AS null_net,
       CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS negative_quantity,
       CAST(coalesce(sum(net_sales_usd), 0) AS DECIMAL(18,2)) AS total_net_usd
FROM silver_tx
