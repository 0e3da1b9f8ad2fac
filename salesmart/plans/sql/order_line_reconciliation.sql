SELECT order_id, header_total, line_total, CAST(header_total - line_total AS DECIMAL(18,2)) AS difference,
       lines, rejected_lines,
       CASE WHEN header_total IS NULL THEN 'NO_HEADER'
            WHEN abs(header_total - line_total) <= 0.01 THEN 'MATCHED'
            WHEN rejected_lines > 0 THEN 'REJECTED_LINES'
            WHEN lines = 0 THEN 'NO_LINES' ELSE 'MISMATCH' END AS status
FROM (
  SELECT order_id, o.total_amount AS header_total,
         CAST(coalesce(l.amount, 0) AS DECIMAL(18,2)) AS line_total,
         coalesce(l.lines, 0) AS lines, coalesce(q.lines, 0) AS rejected_lines
  FROM orders_kept o
  FULL JOIN (SELECT order_id, sum(net_amount) AS amount, count(*) AS lines FROM silver_tx GROUP BY order_id) l USING (order_id)
  FULL JOIN (SELECT record_data->>'order_id' AS order_id, count(*) AS lines FROM quarantine GROUP BY 1) q USING (order_id))
