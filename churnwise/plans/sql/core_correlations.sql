-- Pearson correlations among tenure, charges, number of services and churn, all ordered pairs.
WITH f AS (SELECT tenure, MonthlyCharges, TotalCharges, NumServices, Churn FROM @customer_features@),
long AS (
  SELECT row_number() OVER () AS rid, * FROM f
), cols(name) AS (VALUES ('tenure'), ('MonthlyCharges'), ('TotalCharges'), ('NumServices'), ('Churn')),
v AS (
  SELECT rid, 'tenure' AS name, CAST(tenure AS DOUBLE) AS x FROM long
  UNION ALL SELECT rid, 'MonthlyCharges', MonthlyCharges FROM long
  UNION ALL SELECT rid, 'TotalCharges', TotalCharges FROM long
  UNION ALL SELECT rid, 'NumServices', CAST(NumServices AS DOUBLE) FROM long
  UNION ALL SELECT rid, 'Churn', CAST(Churn AS DOUBLE) FROM long
), pairs AS (
  SELECT a.name AS column_a, b.name AS column_b, count(*) AS n, covar_pop(a.x, b.x) AS c, stddev_pop(a.x) AS sa, stddev_pop(b.x) AS sb
  FROM v a JOIN v b ON a.rid = b.rid WHERE a.x IS NOT NULL AND b.x IS NOT NULL GROUP BY a.name, b.name
)
SELECT column_a, column_b,
       CASE WHEN n >= 2 AND sa > 0 AND sb > 0 THEN CASE WHEN column_a = column_b THEN 1.0 ELSE c / (sa * sb) END END AS correlation
FROM pairs
