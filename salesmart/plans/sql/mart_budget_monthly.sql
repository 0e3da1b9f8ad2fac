SELECT * FROM mart_budget_monthly
