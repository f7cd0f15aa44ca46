-- Mean fixed-model probability with tenure or monthly charges forced to 18 grid values.
WITH q AS (
  SELECT 'tenure' AS feature, quantile_cont(CAST(tenure AS DOUBLE), 0.02) AS lo, quantile_cont(CAST(tenure AS DOUBLE), 0.98) AS hi FROM telco_customers
  UNION ALL
  SELECT 'MonthlyCharges', quantile_cont(MonthlyCharges, 0.02), quantile_cont(MonthlyCharges, 0.98) FROM telco_customers
), grid AS (SELECT feature, CAST(k AS INTEGER) AS grid_index, lo + k * (hi - lo) / 17 AS g FROM q, range(0, 18) r(k))
SELECT grid.feature, grid.grid_index, grid.g AS grid_value,
       avg(1 / (1 + exp(-(-1.5 + 1.2 * CASE WHEN Contract = 'Month-to-month' THEN 1 ELSE 0 END
                          + 0.8 * CASE WHEN InternetService = 'Fiber optic' THEN 1 ELSE 0 END
                          - 0.03 * CASE WHEN grid.feature = 'tenure' THEN grid.g ELSE tenure END
                          + 0.01 * CASE WHEN grid.feature = 'MonthlyCharges' THEN grid.g ELSE MonthlyCharges END)))) AS mean_probability
FROM grid CROSS JOIN telco_customers GROUP BY grid.feature, grid.grid_index, grid.g
