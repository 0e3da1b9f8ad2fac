SELECT * FROM mart_customer_monthly
