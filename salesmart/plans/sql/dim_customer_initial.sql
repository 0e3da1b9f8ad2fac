SELECT * FROM dim_customer_initial
