SELECT * FROM silver_product
