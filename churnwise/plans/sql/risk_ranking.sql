-- Held-out customers per model ranked by predicted risk, ties by customer id.
SELECT model_name, customerID, predicted_churn_probability,
       CAST(row_number() OVER (PARTITION BY model_name ORDER BY predicted_churn_probability DESC, customerID) AS BIGINT) AS risk_rank
FROM holdout_predictions WHERE split = 'test'
