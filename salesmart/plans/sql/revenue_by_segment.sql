SELECT c.customer_segment, CAST(round(sum(f.net_sales), 0) AS DECIMAL(18,0)) AS revenue,
       CAST(count(DISTINCT f.customer_key) AS BIGINT) AS customers
FROM fact f JOIN dim_customer c ON c.customer_key = f.customer_key AND c.is_current
GROUP BY c.customer_segment
