-- Five class-balanced folds: hash order position within class, modulo 5.
WITH l AS (
  SELECT customerID,
         CASE WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') IN ('Yes', '1') THEN 1
              WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') IN ('No', '0') THEN 0 ELSE error('unknown Churn label') END AS churn,
         CAST(('0x' || substr(md5('42:fold:' || customerID), 1, 8)) AS BIGINT) AS h
  FROM telco_customers
)
SELECT customerID, CAST(churn AS INTEGER) AS churn,
       CAST((row_number() OVER (PARTITION BY churn ORDER BY h, customerID) - 1) % 5 + 1 AS INTEGER) AS fold
FROM l
