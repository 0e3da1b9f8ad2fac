, landed AS (
  SELECT s.transaction_date, s.net_sales_usd, t._ingestion_timestamp AS landed_at,
         t._ingestion_timestamp >= date_trunc('month', s.transaction_date) + INTERVAL 1 MONTH AS late
  FROM silver_tx s JOIN bronze_tx t ON t._record_hash = s._record_hash
)
SELECT strftime(transaction_date, '%Y-%m') AS year_month,
       CAST(coalesce(sum(net_sales_usd) FILTER (NOT late), 0) AS DECIMAL(18,2)) AS revenue_at_close,
       CAST(coalesce(sum(net_sales_usd) FILTER (late), 0) AS DECIMAL(18,2)) AS late_revenue,
       CAST(sum(net_sales_usd) AS DECIMAL(18,2)) AS final_revenue,
       count(*) FILTER (late) AS late_lines,
       round(100 * CAST(coalesce(sum(net_sales_usd) FILTER (late), 0) AS DOUBLE) / nullif(sum(net_sales_usd), 0), 2) AS late_pct,
       max(landed_at) AS last_landed_at
FROM landed GROUP BY 1
