SELECT calendar_date, region_name, product_category, transaction_status,
       CAST(sum(net_sales) AS DECIMAL(18,2)) AS revenue_usd,
       CAST(sum(profit_amount) AS DECIMAL(18,2)) AS profit_usd,
       CAST(sum(quantity) AS DOUBLE) AS units_sold,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS line_items
FROM enriched
GROUP BY calendar_date, region_name, product_category, transaction_status
