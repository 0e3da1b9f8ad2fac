SELECT dataset, CAST(count(DISTINCT source_file) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS rows,
       min(timezone('UTC', landed_at)) AS first_landed, max(timezone('UTC', landed_at)) AS last_landed,
       count(*) = 0 AS is_empty
FROM (SELECT 'sales_transactions' AS dataset, source_file, landed_at FROM sales_transactions
      UNION ALL SELECT 'sales_orders', source_file, landed_at FROM sales_orders
      UNION ALL SELECT 'customer_master', source_file, landed_at FROM customer_master
      UNION ALL SELECT 'customer_updates', source_file, landed_at FROM customer_updates
      UNION ALL SELECT 'product_master', source_file, landed_at FROM product_master
      UNION ALL SELECT 'fx_rates', source_file, landed_at FROM fx_rates
      UNION ALL SELECT 'sales_regions', source_file, landed_at FROM sales_regions
      UNION ALL SELECT 'sales_reps', source_file, landed_at FROM sales_reps)
GROUP BY dataset
