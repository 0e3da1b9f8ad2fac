SELECT c.customer_segment, CAST(sum(f.net_sales) AS DECIMAL(18,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT f.customer_key) AS BIGINT) AS customers
FROM fact f
JOIN dim_customer c ON c.customer_key = f.customer_key AND c.effective_start_date <= f.transaction_date
 AND (c.effective_end_date IS NULL OR f.transaction_date < c.effective_end_date)
GROUP BY c.customer_segment
