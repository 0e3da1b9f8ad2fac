, monthly AS (
  SELECT dd.year_month, sum(f.net_sales) AS rev, count(DISTINCT f.order_id) AS orders,
         count(DISTINCT f.customer_key) AS customers, sum(f.profit_amount) AS prof,
         bool_or(f.transaction_date <= DATE '2026-06-15') AS reported
  FROM fact f JOIN dim_date dd ON dd.date_key = f.date_key GROUP BY dd.year_month
)
SELECT m.year_month, CAST(round(m.rev, 0) AS DECIMAL(18,0)) AS total_revenue,
       CASE WHEN p.rev IS NOT NULL AND p.rev <> 0 THEN round(100 * CAST(m.rev - p.rev AS DOUBLE) / CAST(p.rev AS DOUBLE), 2) END AS revenue_growth_pct,
       CAST(m.orders AS BIGINT) AS total_orders, CAST(m.customers AS BIGINT) AS total_customers,
       CAST(round(m.rev / m.orders, 2) AS DECIMAL(18,2)) AS avg_order_value,
       CAST(round(m.prof, 0) AS DECIMAL(18,0)) AS profit
FROM monthly m
LEFT JOIN monthly p ON p.year_month = strftime(CAST(m.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
WHERE m.year_month = (SELECT max(year_month) FROM monthly WHERE reported)
