-- Per-class report at 0.5 with accuracy and macro / weighted averages.
WITH c AS (
  SELECT model_name, split,
         CAST(count(*) FILTER (WHERE actual_churn <> 1 AND NOT predicted_churn_probability >= CAST(0.5 AS DOUBLE)) AS DOUBLE) AS tn,
         CAST(count(*) FILTER (WHERE actual_churn <> 1 AND predicted_churn_probability >= CAST(0.5 AS DOUBLE)) AS DOUBLE) AS fp,
         CAST(count(*) FILTER (WHERE actual_churn = 1 AND NOT predicted_churn_probability >= CAST(0.5 AS DOUBLE)) AS DOUBLE) AS fn,
         CAST(count(*) FILTER (WHERE actual_churn = 1 AND predicted_churn_probability >= CAST(0.5 AS DOUBLE)) AS DOUBLE) AS tp
  FROM holdout_predictions GROUP BY model_name, split
), m AS (
  SELECT *, tn + fp + fn + tp AS n,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1_1,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
         CASE WHEN 2 * tn + fn + fp = 0 THEN 0.0 ELSE 2 * tn / (2 * tn + fn + fp) END AS f1_0,
         tp + fn AS s1, tn + fp AS s0
  FROM c
)
SELECT model_name, split, '0' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, CAST(s0 AS BIGINT) AS support FROM m
UNION ALL SELECT model_name, split, '1', p1, r1, f1_1, CAST(s1 AS BIGINT) FROM m
UNION ALL SELECT model_name, split, 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END, CAST(n AS BIGINT) FROM m
UNION ALL SELECT model_name, split, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, CAST(n AS BIGINT) FROM m
UNION ALL SELECT model_name, split, 'weighted avg',
       CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n END,
       CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n END,
       CASE WHEN n = 0 THEN 0.0 ELSE (f1_0 * s0 + f1_1 * s1) / n END, CAST(n AS BIGINT) FROM m
