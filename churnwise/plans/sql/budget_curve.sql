-- Campaign value per model at budgets of 1% to 80% of held-out customers.
WITH r AS (
  SELECT model_name,
         row_number() OVER w AS rk,
         sum(predicted_churn_probability) OVER w AS s,
         count(*) OVER (PARTITION BY model_name) AS n
  FROM holdout_predictions WHERE split = 'test'
  WINDOW w AS (PARTITION BY model_name ORDER BY predicted_churn_probability DESC, customerID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), grid AS (
  SELECT DISTINCT r.model_name, r.n, g.i,
         greatest(1, CAST(floor(CAST(r.n AS DOUBLE) * (CAST(g.i AS DOUBLE) / CAST(100 AS DOUBLE))) AS BIGINT)) AS k
  FROM r CROSS JOIN range(1, 81) g(i)
)
SELECT grid.model_name, CAST(grid.i AS INTEGER) AS budget_percent, CAST(grid.k AS BIGINT) AS targeted_customers,
       r.s * 0.25 AS expected_saved_customers, CAST(5 * grid.k AS DOUBLE) AS contact_cost,
       0.25 * 200 * r.s AS protected_value, 0.25 * 200 * r.s - 5 * grid.k AS expected_net_value
FROM grid JOIN r ON r.model_name = grid.model_name AND r.rk = grid.k
