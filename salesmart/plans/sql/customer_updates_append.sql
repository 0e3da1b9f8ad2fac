SELECT customer_id, customer_name, customer_type, customer_segment, country, state, city, region,
       industry, sales_rep_id, customer_status, created_date, updated_date,
       source_file AS _source_file, _ingestion_timestamp, 'ERP' AS _source_system, _batch_id,
       _record_hash
FROM bronze_cust WHERE NOT _in_master
