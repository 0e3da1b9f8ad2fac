SELECT t.customer_key, c.customer_name, CAST(round(t.rev, 2) AS DECIMAL(18,2)) AS revenue, t.orders
FROM (SELECT customer_key, sum(net_sales) AS rev, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
      FROM fact GROUP BY customer_key ORDER BY rev DESC, customer_key LIMIT 10) t
LEFT JOIN dim_customer c ON c.customer_key = t.customer_key AND c.is_current
