SELECT o.order_id, o.customer_id, o.order_date, o.order_status, o.total_amount, o.currency,
       o.region_id, o.sales_rep_id, o.source_system,
       CAST(round(o.total_amount * CAST(coalesce(f.rate, 1) AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS total_amount_usd
FROM orders_kept o
LEFT JOIN fx_intervals f
  ON o.currency = f.currency_code AND f.valid_from <= o.order_date
 AND (f.valid_until IS NULL OR o.order_date < f.valid_until)
