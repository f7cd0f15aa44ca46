-- Expected net value of contacting each held-out customer.
SELECT model_name, customerID, predicted_churn_probability,
       predicted_churn_probability * CAST(0.25 AS DOUBLE) * CAST(200 AS DOUBLE) - CAST(5 AS DOUBLE) AS expected_value
FROM holdout_predictions WHERE split = 'test'
