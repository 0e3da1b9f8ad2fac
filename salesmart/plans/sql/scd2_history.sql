SELECT customer_key, customer_id, customer_name, region, customer_segment, customer_status,
       effective_start_date, effective_end_date, is_current
FROM dim_customer
WHERE customer_key IN (SELECT customer_key FROM dim_customer GROUP BY customer_key HAVING count(*) >= 2)
