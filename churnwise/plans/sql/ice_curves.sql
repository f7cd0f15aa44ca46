-- Each customer's fixed-model probability with tenure forced to each grid value.
WITH s AS (
  SELECT count(DISTINCT tenure) AS nd, quantile_cont(CAST(tenure AS DOUBLE), 0.05) AS lo, quantile_cont(CAST(tenure AS DOUBLE), 0.95) AS hi
  FROM telco_customers
), grid AS (
  SELECT DISTINCT CAST(tenure AS DOUBLE) AS g FROM telco_customers, s WHERE s.nd < 100 AND tenure IS NOT NULL
  UNION ALL
  SELECT lo + i * (hi - lo) / 99 FROM s, range(0, 100) r(i) WHERE s.nd >= 100
)
SELECT customerID, grid.g AS grid_value,
       1 / (1 + exp(-(-1.5 + 1.2 * CASE WHEN Contract = 'Month-to-month' THEN 1 ELSE 0 END
                      + 0.8 * CASE WHEN InternetService = 'Fiber optic' THEN 1 ELSE 0 END - 0.03 * grid.g + 0.01 * MonthlyCharges))) AS probability
FROM telco_customers CROSS JOIN grid
