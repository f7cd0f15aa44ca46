-- Every customer scored by the fixed model.
WITH s AS (
  SELECT *, 1 / (1 + exp(-(-1.5 + 1.2 * CASE WHEN Contract = 'Month-to-month' THEN 1 ELSE 0 END
                               + 0.8 * CASE WHEN InternetService = 'Fiber optic' THEN 1 ELSE 0 END
                               - 0.03 * tenure + 0.01 * MonthlyCharges))) AS p
  FROM telco_customers
)
SELECT * EXCLUDE (p), p AS predicted_churn_probability, CAST(p >= 0.5 AS INTEGER) AS predicted_churn FROM s
