, ranked AS (
  SELECT lifetime_revenue, row_number() OVER (ORDER BY lifetime_revenue DESC, customer_key) AS rk,
         count(*) OVER () AS n
  FROM mart_customer_segmentation
)
SELECT CAST(count(*) AS BIGINT) AS customers,
       CAST(floor(count(*) * 0.2) AS BIGINT) AS top_customers,
       CASE WHEN floor(count(*) * 0.2) > 0 AND sum(lifetime_revenue) <> 0
            THEN round(100 * CAST(sum(lifetime_revenue) FILTER (WHERE rk <= floor(n * 0.2)) AS DOUBLE)
                       / CAST(sum(lifetime_revenue) AS DOUBLE), 2) END AS top_revenue_share_pct
FROM ranked
