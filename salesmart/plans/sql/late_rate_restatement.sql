, earlier_rates AS (
  SELECT currency_code, effective_date AS valid_from, exchange_rate_to_usd AS rate,
         lead(effective_date) OVER (PARTITION BY currency_code ORDER BY effective_date) AS valid_until
  FROM (SELECT *, row_number() OVER (PARTITION BY currency_code, effective_date
                    ORDER BY _ingestion_timestamp DESC, exchange_rate_to_usd DESC) AS rn
        FROM fx_typed
        WHERE exchange_rate_to_usd > 0 AND effective_date IS NOT NULL AND _ingestion_timestamp < TIMESTAMP '2025-07-01')
  WHERE rn = 1
),
priced AS (
  SELECT s.*, CAST(coalesce(r.rate, 1) AS DECIMAL(18,6)) AS old_fx_rate
  FROM silver_tx s
  LEFT JOIN earlier_rates r ON r.currency_code = s.currency AND r.valid_from <= s.transaction_date
   AND (r.valid_until IS NULL OR s.transaction_date < r.valid_until)
)
SELECT transaction_id, transaction_date, currency, old_fx_rate, fx_rate AS new_fx_rate,
       CAST(round(net_amount * old_fx_rate, 2) AS DECIMAL(18,2)) AS old_net_sales_usd,
       net_sales_usd AS new_net_sales_usd,
       CAST(net_sales_usd - round(net_amount * old_fx_rate, 2) AS DECIMAL(18,2)) AS difference_usd
FROM priced WHERE old_fx_rate <> fx_rate
