SELECT CASE WHEN orders = 1 THEN '1 (one-off)' WHEN orders <= 3 THEN '2-3'
            WHEN orders <= 10 THEN '4-10' ELSE '10+' END AS frequency_band,
       CAST(count(*) AS BIGINT) AS customers, CAST(min(orders) AS BIGINT) AS min_orders
FROM (SELECT customer_key, count(DISTINCT order_id) AS orders FROM fact GROUP BY customer_key)
GROUP BY 1
