SELECT table_name, CAST(row_count AS BIGINT) AS row_count, CAST(column_count AS INTEGER) AS column_count,
       CAST(5 AS INTEGER) AS lineage_columns
FROM (SELECT 'sales_transactions' AS table_name, (SELECT count(*) FROM bronze_tx) AS row_count, 22 AS column_count
      UNION ALL SELECT 'sales_orders', (SELECT count(DISTINCT sha256(concat_ws('|',
          coalesce(length(order_id) || ':' || order_id, '-'), coalesce(length(customer_id) || ':' || customer_id, '-'),
          coalesce(length(order_date) || ':' || order_date, '-'), coalesce(length(order_status) || ':' || order_status, '-'),
          coalesce(length(total_amount) || ':' || total_amount, '-'), coalesce(length(currency) || ':' || currency, '-'),
          coalesce(length(region_id) || ':' || region_id, '-'), coalesce(length(sales_rep_id) || ':' || sales_rep_id, '-'),
          coalesce(length(source_system) || ':' || source_system, '-')))) FROM sales_orders), 14
      UNION ALL SELECT 'customer_master', (SELECT count(*) FROM bronze_cust_master), 18
      UNION ALL SELECT 'customer_updates', (SELECT count(*) FROM bronze_cust_updates), 18
      UNION ALL SELECT 'product_master', (SELECT count(*) FROM prod_bronze), 15
      UNION ALL SELECT 'fx_rates', (SELECT count(*) FROM (SELECT DISTINCT currency_code, currency_name, exchange_rate_to_usd, effective_date FROM fx_rates)), 9
      UNION ALL SELECT 'sales_regions', (SELECT count(*) FROM (SELECT DISTINCT region_id, region_name, country, state, territory FROM sales_regions)), 10
      UNION ALL SELECT 'sales_reps', (SELECT count(*) FROM (SELECT DISTINCT sales_rep_id, sales_rep_name, region_id, sales_rep_email, hire_date, status FROM sales_reps)), 11)
