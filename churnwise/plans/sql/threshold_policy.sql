-- Per model: the out-of-fold F1-best threshold (lowest on ties) and its held-out metrics.
WITH grid AS (SELECT CAST(i AS DOUBLE) / CAST(100 AS DOUBLE) AS t FROM range(5, 96) r(i)),
o AS (
  SELECT h.model_name, grid.t,
         CAST(count(*) FILTER (WHERE actual_churn <> 1 AND predicted_churn_probability >= grid.t) AS DOUBLE) AS fp,
         CAST(count(*) FILTER (WHERE actual_churn = 1 AND NOT predicted_churn_probability >= grid.t) AS DOUBLE) AS fn,
         CAST(count(*) FILTER (WHERE actual_churn = 1 AND predicted_churn_probability >= grid.t) AS DOUBLE) AS tp
  FROM holdout_predictions h CROSS JOIN grid WHERE h.split = 'oof' GROUP BY h.model_name, grid.t
), best AS (
  SELECT model_name, t, f1 FROM (
    SELECT model_name, t, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
           row_number() OVER (PARTITION BY model_name ORDER BY CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END DESC, t) AS rk
    FROM o
  ) WHERE rk = 1
), c AS (
  SELECT b.model_name, b.t, b.f1 AS oof_f1,
         CAST(count(*) FILTER (WHERE actual_churn <> 1 AND NOT predicted_churn_probability >= b.t) AS DOUBLE) AS tn,
         CAST(count(*) FILTER (WHERE actual_churn <> 1 AND predicted_churn_probability >= b.t) AS DOUBLE) AS fp,
         CAST(count(*) FILTER (WHERE actual_churn = 1 AND NOT predicted_churn_probability >= b.t) AS DOUBLE) AS fn,
         CAST(count(*) FILTER (WHERE actual_churn = 1 AND predicted_churn_probability >= b.t) AS DOUBLE) AS tp
  FROM holdout_predictions h JOIN best b ON b.model_name = h.model_name WHERE h.split = 'test'
  GROUP BY b.model_name, b.t, b.f1
)
SELECT model_name, t AS decision_threshold, 'f1' AS selection_metric, CAST(42 AS INTEGER) AS seed, oof_f1,
       CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
       ((CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END) + (CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END)) / 2 AS balanced_accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS specificity,
       CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS npv,
       CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + fp) / (tp + tn + fp + fn) END AS flagged_rate
FROM c
