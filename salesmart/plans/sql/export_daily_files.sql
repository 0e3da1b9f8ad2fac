SELECT transaction_date AS dt, CAST(1 AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS rows
FROM silver_tx GROUP BY transaction_date
