SELECT * FROM fact_unmatched
