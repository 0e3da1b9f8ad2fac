SELECT CAST(count(*) AS BIGINT) AS rejected_rows,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(json_extract_string(record_data, '$.net_amount'), '-?[0-9]+(\.[0-9]+)?')
                              THEN TRY_CAST(json_extract_string(record_data, '$.net_amount') AS DECIMAL(18,2)) END), 0) AS DECIMAL(18,2)) AS rejected_net
FROM quarantine
