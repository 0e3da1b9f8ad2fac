SELECT customer_id, customer_key, change_type,
       CASE WHEN change_type = 'changed' THEN changed_columns ELSE '' END AS changed_columns
FROM cust_changes
