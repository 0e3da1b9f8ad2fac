SELECT CAST(count(*) FILTER (WHERE change_type = 'changed') AS BIGINT) AS versions_closed,
       CAST(count(*) FILTER (WHERE change_type IN ('new', 'changed')) AS BIGINT) AS versions_opened,
       CAST((SELECT count(*) FROM dim_customer) AS BIGINT) AS total_versions,
       CAST((SELECT count(*) FROM dim_customer WHERE is_current) AS BIGINT) AS current_versions
FROM cust_changes
