-- Churn rate per contract type.
SELECT Contract, CAST(count(*) AS BIGINT) AS customers,
       avg(CASE WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') IN ('Yes', '1') THEN 1.0
                WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') IN ('No', '0') THEN 0.0 ELSE error('unknown Churn label') END) AS churn_rate
FROM telco_customers GROUP BY Contract
