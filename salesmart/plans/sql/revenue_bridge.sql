, bridge_groups AS (
  SELECT f.product_key, f.currency, CAST(date_trunc('month', f.transaction_date) AS DATE) AS month,
         sum(f.quantity) AS q, sum(s.net_amount) AS l, sum(f.net_sales) AS r
  FROM fact f JOIN silver_tx s ON s.transaction_id = f.transaction_id
  GROUP BY ALL
),
bridge_pairs AS (
  SELECT coalesce(n.month, CAST(o.month + INTERVAL 1 MONTH AS DATE)) AS month, n.month AS sold, n.r, o.r AS r0,
         CAST(o.r AS DOUBLE) AS before, CAST(n.r AS DOUBLE) AS now,
         n.q * CAST(o.r AS DOUBLE) / o.q AS old_price, CAST(n.l AS DOUBLE) * CAST(o.r AS DOUBLE) / CAST(o.l AS DOUBLE) AS old_rate,
         coalesce(n.q > 0 AND n.l > 0 AND n.r > 0 AND o.q > 0 AND o.l > 0 AND o.r > 0, false) AS goes_on
  FROM bridge_groups n FULL JOIN bridge_groups o
    ON n.product_key IS NOT DISTINCT FROM o.product_key AND n.currency = o.currency AND n.month = CAST(o.month + INTERVAL 1 MONTH AS DATE)
)
SELECT strftime(month, '%Y-%m') AS year_month,
       CAST(coalesce(sum(r0), 0) AS DECIMAL(18,2)) AS previous_revenue,
       CAST(coalesce(sum(r), 0) AS DECIMAL(18,2)) AS revenue,
       round(coalesce(sum(old_price - before) FILTER (goes_on), 0), 2) AS volume_effect,
       round(coalesce(sum(old_rate - old_price) FILTER (goes_on), 0), 2) AS price_effect,
       round(coalesce(sum(now - old_rate) FILTER (goes_on), 0), 2) AS currency_effect,
       CAST(coalesce(sum(r) FILTER (NOT goes_on), 0) AS DECIMAL(18,2)) AS gained_revenue,
       CAST(coalesce(sum(-r0) FILTER (NOT goes_on), 0) AS DECIMAL(18,2)) AS lost_revenue
FROM bridge_pairs GROUP BY month HAVING count(sold) > 0
