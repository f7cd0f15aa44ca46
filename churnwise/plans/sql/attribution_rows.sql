-- Linear log-odds attributions against the mean of all customers.
WITH e AS (
  SELECT customerID, CASE WHEN Contract = 'Month-to-month' THEN 1.0 ELSE 0.0 END AS a,
         CASE WHEN InternetService = 'Fiber optic' THEN 1.0 ELSE 0.0 END AS b,
         CAST(tenure AS DOUBLE) AS t, MonthlyCharges AS m
  FROM telco_customers
), mu AS (SELECT avg(a) AS ma, avg(b) AS mb, avg(t) AS mt, avg(m) AS mm FROM e),
base AS (SELECT -1.5 + 1.2 * ma + 0.8 * mb - 0.03 * mt + 0.01 * mm AS base_value, * FROM mu)
SELECT customerID, 'contract_month_to_month' AS feature, a AS feature_value, 1.2 * (a - ma) AS attribution, base_value, 'log_odds' AS output_scale FROM e, base
UNION ALL SELECT customerID, 'fiber_optic', b, 0.8 * (b - mb), base_value, 'log_odds' FROM e, base
UNION ALL SELECT customerID, 'tenure', t, -0.03 * (t - mt), base_value, 'log_odds' FROM e, base
UNION ALL SELECT customerID, 'MonthlyCharges', m, 0.01 * (m - mm), base_value, 'log_odds' FROM e, base
