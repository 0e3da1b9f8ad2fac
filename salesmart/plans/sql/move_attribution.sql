, movers AS (
  SELECT customer_key, max(CASE WHEN is_current THEN effective_start_date END) AS current_start
  FROM dim_customer GROUP BY customer_key
  HAVING count(*) > 1 AND max(CASE WHEN is_current THEN effective_start_date END) > DATE '2025-01-01'
)
SELECT f.customer_key, dd.year_month, r.region_name,
       CASE WHEN f.transaction_date < m.current_start THEN 'BEFORE move' ELSE 'AFTER move' END AS period,
       CAST(sum(f.net_sales) AS DECIMAL(18,2)) AS revenue, CAST(count(*) AS BIGINT) AS lines
FROM fact f JOIN movers m ON m.customer_key = f.customer_key
JOIN dim_date dd ON dd.date_key = f.date_key
LEFT JOIN dim_region r ON r.region_key = f.region_key
GROUP BY 1, 2, 3, 4
