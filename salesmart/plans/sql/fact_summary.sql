SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(DISTINCT sales_key) AS BIGINT) AS distinct_sales,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS customers,
       CAST(count(DISTINCT product_key) AS BIGINT) AS products,
       CAST(count(DISTINCT region_key) AS BIGINT) AS regions,
       CAST(sum(net_sales) AS DECIMAL(18,2)) AS total_revenue,
       CAST(sum(profit_amount) AS DECIMAL(18,2)) AS total_profit,
       CASE WHEN sum(net_sales) <> 0 THEN round(100 * CAST(sum(profit_amount) AS DOUBLE) / CAST(sum(net_sales) AS DOUBLE), 2) END AS margin_pct
FROM fact
