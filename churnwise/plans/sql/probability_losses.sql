-- Rows, Brier score and clipped log loss per model and split.
SELECT model_name, split, CAST(count(*) AS BIGINT) AS rows,
       avg(pow(predicted_churn_probability - actual_churn, 2)) AS brier_score,
       avg(-(actual_churn * ln(least(greatest(predicted_churn_probability, 2.220446049250313e-16), 1 - 2.220446049250313e-16))
             + (1 - actual_churn) * ln(1 - least(greatest(predicted_churn_probability, 2.220446049250313e-16), 1 - 2.220446049250313e-16)))) AS log_loss
FROM holdout_predictions GROUP BY model_name, split
