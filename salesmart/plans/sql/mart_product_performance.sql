SELECT product_key, product_name, product_category, product_subcategory, revenue_usd, profit_usd,
       units_sold, orders, line_items,
       CASE WHEN qty <> 0 THEN round(CAST(gross AS DOUBLE) / qty, 2) END AS avg_selling_price,
       CASE WHEN sum(revenue_usd) OVER () <> 0
            THEN round(100 * CAST(revenue_usd AS DOUBLE) / CAST(sum(revenue_usd) OVER () AS DOUBLE), 2) END AS revenue_pct
FROM (SELECT product_key, product_name, product_category, product_subcategory,
             CAST(sum(net_sales) AS DECIMAL(18,2)) AS revenue_usd,
             CAST(sum(profit_amount) AS DECIMAL(18,2)) AS profit_usd,
             CAST(sum(quantity) AS DOUBLE) AS units_sold,
             CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
             CAST(count(*) AS BIGINT) AS line_items,
             sum(gross_amount_usd) AS gross, sum(quantity) AS qty
      FROM enriched GROUP BY product_key, product_name, product_category, product_subcategory)
