SELECT transaction_id, CAST(count(*) AS BIGINT) AS copies
FROM bronze_tx WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
