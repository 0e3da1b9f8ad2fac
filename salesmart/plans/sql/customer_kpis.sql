, m AS (SELECT max(year_month) AS ym FROM mart_customer_monthly WHERE year_month < '2026-06'),
per AS (
  SELECT g.customer_key, bool_or(g.is_new_customer) AS is_new, bool_or(g.revenue_usd > 0) AS buyer,
         sum(g.revenue_usd) AS rev
  FROM mart_customer_monthly g WHERE g.year_month = (SELECT ym FROM m) GROUP BY g.customer_key
)
SELECT (SELECT ym FROM m) AS year_month,
       CAST(count(*) AS BIGINT) AS total_customers,
       CAST(count(*) FILTER (WHERE c.customer_status = 'ACTIVE') AS BIGINT) AS active_customers,
       CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE NOT is_new AND buyer) AS BIGINT) AS returning_customers,
       CAST(CASE WHEN count(*) FILTER (WHERE buyer) > 0
                 THEN round(sum(rev) / count(*) FILTER (WHERE buyer), 2) END AS DECIMAL(18,2)) AS avg_revenue_per_customer
FROM per LEFT JOIN dim_customer c ON c.customer_key = per.customer_key AND c.is_current
