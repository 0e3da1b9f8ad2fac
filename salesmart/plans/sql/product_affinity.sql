, bought AS (SELECT DISTINCT order_id, product_key FROM fact),
each AS (SELECT product_key, count(*) AS orders FROM bought GROUP BY product_key)
SELECT a.product_key AS product_key_a, b.product_key AS product_key_b, count(*) AS orders_together,
       any_value(ea.orders) AS orders_a, any_value(eb.orders) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM fact)
         / (any_value(ea.orders) * any_value(eb.orders)) AS lift
FROM bought a
JOIN bought b ON a.order_id = b.order_id AND a.product_key < b.product_key
JOIN each ea ON ea.product_key = a.product_key
JOIN each eb ON eb.product_key = b.product_key
GROUP BY a.product_key, b.product_key
