SELECT dd.year, dd.month, CAST(sum(f.net_sales) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(f.profit_amount) AS DECIMAL(18,2)) AS profit,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT f.customer_key) AS BIGINT) AS customers
FROM fact f JOIN dim_date dd ON dd.date_key = f.date_key
GROUP BY dd.year, dd.month
