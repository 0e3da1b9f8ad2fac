SELECT customer_segment_value, CAST(count(*) AS BIGINT) AS customers,
       CAST(round(sum(lifetime_revenue), 0) AS DECIMAL(18,0)) AS lifetime_revenue,
       round(100 * CAST(sum(lifetime_revenue) AS DOUBLE) / CAST((SELECT sum(lifetime_revenue) FROM mart_customer_segmentation) AS DOUBLE), 2) AS share_pct
FROM mart_customer_segmentation GROUP BY customer_segment_value
