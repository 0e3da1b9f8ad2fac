SELECT * FROM bronze_tx
