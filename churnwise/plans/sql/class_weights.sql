-- Class-balancing weight per class: rows over twice the class count.
WITH l AS (
  SELECT CASE WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') IN ('Yes', '1') THEN 1
              WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') IN ('No', '0') THEN 0 ELSE error('unknown Churn label') END AS churn
  FROM telco_customers
)
SELECT CAST(churn AS INTEGER) AS churn, CAST(count(*) AS BIGINT) AS customers, (SELECT count(*) FROM l) / (2.0 * count(*)) AS weight
FROM l GROUP BY churn
