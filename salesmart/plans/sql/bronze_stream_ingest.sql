SELECT * REPLACE ('S1' AS _batch_id) FROM bronze_tx
