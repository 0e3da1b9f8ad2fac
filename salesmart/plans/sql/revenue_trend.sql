SELECT dd.year_month, CAST(round(sum(f.net_sales), 0) AS DECIMAL(18,0)) AS revenue,
       CAST(round(sum(f.profit_amount), 0) AS DECIMAL(18,0)) AS profit,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders
FROM fact f JOIN dim_date dd ON dd.date_key = f.date_key GROUP BY dd.year_month
