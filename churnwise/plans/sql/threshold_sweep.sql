-- Metrics at thresholds i / 100, i = 5..95, per model and split.
WITH grid AS (SELECT CAST(i AS DOUBLE) / CAST(100 AS DOUBLE) AS t FROM range(5, 96) r(i)),
c AS (
  SELECT h.model_name, h.split, grid.t,
         CAST(count(*) FILTER (WHERE actual_churn <> 1 AND NOT predicted_churn_probability >= grid.t) AS DOUBLE) AS tn,
         CAST(count(*) FILTER (WHERE actual_churn <> 1 AND predicted_churn_probability >= grid.t) AS DOUBLE) AS fp,
         CAST(count(*) FILTER (WHERE actual_churn = 1 AND NOT predicted_churn_probability >= grid.t) AS DOUBLE) AS fn,
         CAST(count(*) FILTER (WHERE actual_churn = 1 AND predicted_churn_probability >= grid.t) AS DOUBLE) AS tp
  FROM holdout_predictions h CROSS JOIN grid GROUP BY h.model_name, h.split, grid.t
)
SELECT model_name, split, t AS threshold,
       CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
       ((CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END) + (CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END)) / 2 AS balanced_accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
