SELECT * FROM mart_customer_segmentation
