SELECT r.region_name, CAST(round(sum(f.net_sales), 0) AS DECIMAL(18,0)) AS revenue,
       round(100 * CAST(sum(f.net_sales) AS DOUBLE) / CAST((SELECT sum(net_sales) FROM fact) AS DOUBLE), 2) AS share_pct
FROM fact f JOIN dim_region r ON r.region_key = f.region_key GROUP BY r.region_name
