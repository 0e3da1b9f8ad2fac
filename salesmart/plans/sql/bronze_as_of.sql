SELECT * FROM bronze_tx WHERE _ingestion_timestamp <= TIMESTAMP '2025-06-30 23:59:59'
