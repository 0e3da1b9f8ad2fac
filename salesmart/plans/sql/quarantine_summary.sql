SELECT array_to_string(error_reason, ',') AS error_reason, CAST(count(*) AS BIGINT) AS rows
FROM quarantine GROUP BY 1
