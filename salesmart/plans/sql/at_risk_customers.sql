SELECT CAST(count(*) AS BIGINT) AS at_risk_customers,
       CAST(round(coalesce(sum(s.lifetime_revenue), 0), 0) AS DECIMAL(18,0)) AS revenue_at_risk
FROM (SELECT customer_key, max(transaction_date) AS last_purchase FROM fact GROUP BY customer_key) l
LEFT JOIN mart_customer_segmentation s ON s.customer_key = l.customer_key
WHERE l.last_purchase <= DATE '2026-06-15' - INTERVAL 180 DAY
