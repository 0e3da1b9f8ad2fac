SELECT p.product_category, CAST(round(sum(f.net_sales), 0) AS DECIMAL(18,0)) AS revenue,
       CAST(sum(f.quantity) AS DOUBLE) AS units
FROM fact f JOIN dim_product p ON p.product_key = f.product_key AND p.is_current
GROUP BY p.product_category
