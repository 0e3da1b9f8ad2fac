SELECT CAST(count(*) AS BIGINT) AS versions,
       CAST(count(*) FILTER (WHERE is_current) AS BIGINT) AS current_rows,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS distinct_keys,
       CAST(round(CAST(count(*) AS DECIMAL(38,10)) / count(DISTINCT customer_key), 4) AS DOUBLE) AS avg_versions_per_key,
       CAST((SELECT count(*) FROM (SELECT customer_key FROM dim_customer GROUP BY customer_key HAVING count(*) > 1)) AS BIGINT) AS changed_keys
FROM dim_customer
