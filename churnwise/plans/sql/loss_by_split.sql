-- Out-of-fold against held-out log loss per model.
WITH l AS (
  SELECT model_name, split,
         -(actual_churn * ln(least(greatest(predicted_churn_probability, 2.220446049250313e-16), 1 - 2.220446049250313e-16))
           + (1 - actual_churn) * ln(1 - least(greatest(predicted_churn_probability, 2.220446049250313e-16), 1 - 2.220446049250313e-16))) AS loss
  FROM holdout_predictions
)
SELECT model_name, avg(loss) FILTER (WHERE split = 'oof') AS train_log_loss, avg(loss) FILTER (WHERE split = 'test') AS test_log_loss,
       avg(loss) FILTER (WHERE split = 'test') - avg(loss) FILTER (WHERE split = 'oof') AS gap
FROM l GROUP BY model_name
