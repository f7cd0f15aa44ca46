-- Threshold metrics at 0.30 per model and split; ratios with a zero denominator are 0.
WITH c AS (
  SELECT model_name, split,
         CAST(count(*) FILTER (WHERE actual_churn <> 1 AND NOT predicted_churn_probability >= CAST(0.30 AS DOUBLE)) AS DOUBLE) AS tn,
         CAST(count(*) FILTER (WHERE actual_churn <> 1 AND predicted_churn_probability >= CAST(0.30 AS DOUBLE)) AS DOUBLE) AS fp,
         CAST(count(*) FILTER (WHERE actual_churn = 1 AND NOT predicted_churn_probability >= CAST(0.30 AS DOUBLE)) AS DOUBLE) AS fn,
         CAST(count(*) FILTER (WHERE actual_churn = 1 AND predicted_churn_probability >= CAST(0.30 AS DOUBLE)) AS DOUBLE) AS tp
  FROM holdout_predictions GROUP BY model_name, split
)
SELECT model_name, split,
       CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
       ((CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END) + (CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END)) / 2 AS balanced_accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS specificity,
       CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS npv,
       CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + fp) / (tp + tn + fp + fn) END AS flagged_rate
FROM c
