-- The first max(1, floor(0.2 n)) held-out customers by risk per model.
WITH r AS (
  SELECT model_name, customerID, predicted_churn_probability,
         row_number() OVER (PARTITION BY model_name ORDER BY predicted_churn_probability DESC, customerID) AS risk_rank,
         count(*) OVER (PARTITION BY model_name) AS n
  FROM holdout_predictions WHERE split = 'test'
)
SELECT model_name, customerID, predicted_churn_probability, CAST(risk_rank AS BIGINT) AS risk_rank
FROM r WHERE risk_rank <= greatest(1, CAST(floor(CAST(n AS DOUBLE) * CAST(0.20 AS DOUBLE)) AS BIGINT))
