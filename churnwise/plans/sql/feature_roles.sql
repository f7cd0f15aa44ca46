-- Predictors of the loaded customer table in table order: text columns are categorical.
WITH d AS (SELECT column_name, column_type, row_number() OVER () AS ord FROM (DESCRIBE SELECT * FROM @customer_load@))
SELECT column_name, CAST(row_number() OVER (ORDER BY ord) AS INTEGER) AS position,
       CASE WHEN column_type IN ('VARCHAR', 'BOOLEAN') THEN 'categorical' ELSE 'numeric' END AS role
FROM d WHERE column_name NOT IN ('Churn', 'customerID', 'msno')
