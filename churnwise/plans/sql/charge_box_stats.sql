-- Box-plot statistics of monthly charges per outcome.
WITH l AS (
  SELECT MonthlyCharges AS x,
         CASE WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') IN ('Yes', '1') THEN 1
              WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') IN ('No', '0') THEN 0 ELSE error('unknown Churn label') END AS churn
  FROM telco_customers
), q AS (
  SELECT churn, count(*) AS customers, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM l GROUP BY churn
), w AS (
  SELECT q.churn, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low, max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
  FROM l JOIN q USING (churn) GROUP BY q.churn
)
SELECT CAST(q.churn AS INTEGER) AS churn, CAST(q.customers AS BIGINT) AS customers, q.q1, q.median, q.q3, w.whisker_low, w.whisker_high,
       CAST((SELECT count(*) FROM l WHERE l.churn = q.churn AND (l.x < w.whisker_low OR l.x > w.whisker_high)) AS BIGINT) AS outliers
FROM q JOIN w USING (churn)
