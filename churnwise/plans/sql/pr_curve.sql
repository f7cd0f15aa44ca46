-- Precision-recall points at every distinct score, the end point and prevalence.
WITH g AS (
  SELECT model_name, split, predicted_churn_probability AS p,
         sum(CASE WHEN actual_churn = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN actual_churn = 1 THEN 0 ELSE 1 END) AS neg
  FROM holdout_predictions GROUP BY model_name, split, predicted_churn_probability
), c AS (
  SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn,
         sum(pos) OVER (PARTITION BY model_name, split) AS tp_all, sum(pos + neg) OVER (PARTITION BY model_name, split) AS n_all
  FROM g WINDOW w AS (PARTITION BY model_name, split ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT model_name, split, p AS threshold,
       CAST(cp AS DOUBLE) / (cp + cn) AS precision,
       CASE WHEN tp_all > 0 THEN CAST(cp AS DOUBLE) / tp_all END AS recall,
       CAST(tp_all AS DOUBLE) / n_all AS prevalence
FROM c
UNION ALL
SELECT DISTINCT model_name, split, CAST(NULL AS DOUBLE), 1.0, 0.0, CAST(tp_all AS DOUBLE) / n_all FROM c
