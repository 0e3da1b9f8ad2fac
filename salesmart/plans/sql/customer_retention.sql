, buyers AS (SELECT DISTINCT customer_key, year_month FROM mart_customer_monthly WHERE revenue_usd > 0),
per AS (
  SELECT b.year_month, count(*) AS buyers, count(p.customer_key) AS retained
  FROM buyers b
  LEFT JOIN buyers p ON p.customer_key = b.customer_key
   AND p.year_month = strftime(CAST(b.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
  GROUP BY b.year_month
)
SELECT a.year_month, CAST(a.buyers AS BIGINT) AS buyers, CAST(a.retained AS BIGINT) AS retained,
       round(100 * CAST(a.retained AS DOUBLE) / a.buyers, 2) AS retention_pct,
       CAST(coalesce(p.buyers, 0) AS BIGINT) AS prior_buyers,
       CASE WHEN coalesce(p.buyers, 0) > 0 THEN round(100 * CAST(a.retained AS DOUBLE) / p.buyers, 2) END AS prior_retention_pct
FROM per a
LEFT JOIN per p ON p.year_month = strftime(CAST(a.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
