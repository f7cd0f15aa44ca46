-- Count and share of each outcome.
WITH l AS (
  SELECT CASE WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') IN ('Yes', '1') THEN 1
              WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') IN ('No', '0') THEN 0 ELSE error('unknown Churn label') END AS churn
  FROM telco_customers
)
SELECT CAST(churn AS INTEGER) AS churn, CASE churn WHEN 1 THEN 'Churned' ELSE 'Stayed' END AS outcome,
       CAST(count(*) AS BIGINT) AS customers, count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM l) AS share
FROM l GROUP BY churn
