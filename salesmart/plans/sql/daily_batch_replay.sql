SELECT * FROM silver_tx
