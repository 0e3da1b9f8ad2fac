SELECT year_month,
       CAST(count(DISTINCT customer_key) FILTER (WHERE is_new_customer) AS BIGINT) AS new_customers,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS total_active_customers
FROM mart_customer_monthly GROUP BY year_month
