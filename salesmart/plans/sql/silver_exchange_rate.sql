SELECT * FROM silver_exchange_rate
