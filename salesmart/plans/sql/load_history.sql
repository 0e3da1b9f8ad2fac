SELECT batch_time, files, rows,
       CAST(sum(rows) OVER (ORDER BY batch_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_rows
FROM (SELECT _ingestion_timestamp AS batch_time, CAST(count(DISTINCT _source_file) AS BIGINT) AS files,
             CAST(count(*) AS BIGINT) AS rows
      FROM bronze_tx GROUP BY _ingestion_timestamp)
