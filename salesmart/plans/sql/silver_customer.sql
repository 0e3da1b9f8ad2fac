SELECT * FROM silver_customer
