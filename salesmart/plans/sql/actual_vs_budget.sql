SELECT b.year_month, b.budget_usd,
       CAST(round(coalesce(a.actual, 0), 0) AS DECIMAL(18,0)) AS actual_usd,
       CAST(round(coalesce(a.actual, 0) - b.budget_usd, 0) AS DECIMAL(18,0)) AS variance,
       round(100 * CAST(coalesce(a.actual, 0) - b.budget_usd AS DOUBLE) / CAST(b.budget_usd AS DOUBLE), 2) AS variance_pct
FROM mart_budget_monthly b
LEFT JOIN (SELECT dd.year_month, sum(f.net_sales) AS actual
           FROM fact f JOIN dim_date dd ON dd.date_key = f.date_key
           WHERE f.transaction_date <= DATE '2026-06-15' GROUP BY dd.year_month) a
  ON a.year_month = b.year_month
