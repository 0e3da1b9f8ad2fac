SELECT t.product_key, p.product_name, CAST(round(t.rev, 2) AS DECIMAL(18,2)) AS revenue, t.units
FROM (SELECT product_key, sum(net_sales) AS rev, CAST(sum(quantity) AS DOUBLE) AS units
      FROM fact GROUP BY product_key ORDER BY rev DESC, product_key LIMIT 10) t
LEFT JOIN dim_product p ON p.product_key = t.product_key AND p.is_current
