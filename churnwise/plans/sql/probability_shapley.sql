-- Exact Shapley values of the fixed model probability against a five-customer background.
WITH e AS (
  SELECT customerID,
         CASE WHEN Contract = 'Month-to-month' THEN 1.0 ELSE 0.0 END AS a,
         CASE WHEN InternetService = 'Fiber optic' THEN 1.0 ELSE 0.0 END AS b,
         CAST(tenure AS DOUBLE) AS t, MonthlyCharges AS m,
         CAST(('0x' || substr(md5('42:background:' || customerID), 1, 8)) AS BIGINT) AS h
  FROM telco_customers
), bg AS (SELECT a, b, t, m FROM e ORDER BY h, customerID LIMIT 5),
masks AS (SELECT CAST(i AS INTEGER) AS mask FROM range(0, 16) r(i)),
v AS (
  SELECT e.customerID, masks.mask,
         avg(1 / (1 + exp(-(-1.5 + 1.2 * CASE WHEN masks.mask & 1 > 0 THEN e.a ELSE bg.a END
                                  + 0.8 * CASE WHEN masks.mask & 2 > 0 THEN e.b ELSE bg.b END
                                  - 0.03 * CASE WHEN masks.mask & 4 > 0 THEN e.t ELSE bg.t END
                                  + 0.01 * CASE WHEN masks.mask & 8 > 0 THEN e.m ELSE bg.m END)))) AS v
  FROM e CROSS JOIN masks CROSS JOIN bg GROUP BY e.customerID, masks.mask
), feats(bit, name) AS (VALUES (1, 'Contract'), (2, 'InternetService'), (4, 'tenure'), (8, 'MonthlyCharges'))
SELECT v1.customerID, feats.name AS feature,
       sum(CASE bit_count(v1.mask) WHEN 0 THEN 6.0 / 24 WHEN 1 THEN 2.0 / 24 WHEN 2 THEN 2.0 / 24 ELSE 6.0 / 24 END * (v2.v - v1.v)) AS shapley_value,
       any_value(v0.v) AS base_value
FROM v v1 JOIN feats ON v1.mask & feats.bit = 0
JOIN v v2 ON v2.customerID = v1.customerID AND v2.mask = v1.mask | feats.bit
JOIN v v0 ON v0.customerID = v1.customerID AND v0.mask = 0
GROUP BY v1.customerID, feats.name
