-- Expected months and revenue of remaining customers from Kaplan-Meier curves per type of contract.
WITH c AS (
  SELECT customerID, Contract, tenure, MonthlyCharges, CASE WHEN trim(Churn) IN ('Yes', '1') THEN 1 ELSE 0 END AS gone
  FROM telco_customers
), steps AS (
  SELECT k.Contract, k.tenure AS u,
         1 - CAST((SELECT count(*) FROM c WHERE c.Contract = k.Contract AND c.tenure = k.tenure AND gone = 1) AS DOUBLE)
           / (SELECT count(*) FROM c WHERE c.Contract = k.Contract AND c.tenure >= k.tenure) AS stayed
  FROM (SELECT DISTINCT Contract, tenure FROM c) k
), s AS (
  SELECT g.Contract, m.month, coalesce(product(stayed), 1) AS survival
  FROM (SELECT DISTINCT Contract FROM c) g CROSS JOIN (SELECT unnest(range(0, 200)) AS month) m
  LEFT JOIN steps ON steps.Contract = g.Contract AND steps.u <= m.month
  GROUP BY ALL
), ahead AS (
  SELECT now.Contract, now.month, max(later.survival) FILTER (WHERE later.month = now.month + 12) / now.survival AS survival_12m,
         sum(later.survival) / now.survival AS expected_months
  FROM s now JOIN s later ON later.Contract = now.Contract AND later.month BETWEEN now.month + 1 AND now.month + 12
  WHERE now.survival > 0
  GROUP BY now.Contract, now.month, now.survival
)
SELECT c.customerID, c.Contract, c.tenure, c.MonthlyCharges, a.survival_12m, a.expected_months,
       a.expected_months * c.MonthlyCharges AS expected_revenue
FROM c JOIN ahead a ON a.Contract = c.Contract AND a.month = c.tenure
WHERE c.gone = 0
