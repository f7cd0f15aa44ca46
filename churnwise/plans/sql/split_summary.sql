-- Customers, churners and churn rate per split and overall.
WITH c AS (
  SELECT customerID, min(split) AS split, max(actual_churn) AS y FROM holdout_predictions GROUP BY customerID
)
SELECT split, CAST(count(*) AS BIGINT) AS customers, CAST(sum(y) AS BIGINT) AS churners, CAST(sum(y) AS DOUBLE) / count(*) AS churn_rate
FROM c GROUP BY split
UNION ALL
SELECT 'all', CAST(count(*) AS BIGINT), CAST(sum(y) AS BIGINT), CAST(sum(y) AS DOUBLE) / count(*) FROM c
