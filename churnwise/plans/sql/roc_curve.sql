-- ROC points at every distinct score plus the (0, 0) start at threshold +infinity.
WITH g AS (
  SELECT model_name, split, predicted_churn_probability AS p,
         sum(CASE WHEN actual_churn = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN actual_churn = 1 THEN 0 ELSE 1 END) AS neg
  FROM holdout_predictions GROUP BY model_name, split, predicted_churn_probability
), c AS (
  SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn,
         sum(pos) OVER (PARTITION BY model_name, split) AS tp_all, sum(neg) OVER (PARTITION BY model_name, split) AS tn_all
  FROM g WINDOW w AS (PARTITION BY model_name, split ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT model_name, split, p AS threshold,
       CASE WHEN tn_all > 0 THEN CAST(cn AS DOUBLE) / tn_all END AS fpr,
       CASE WHEN tp_all > 0 THEN CAST(cp AS DOUBLE) / tp_all END AS tpr
FROM c
UNION ALL
SELECT DISTINCT model_name, split, CAST('inf' AS DOUBLE), CASE WHEN tn_all > 0 THEN 0.0 END, CASE WHEN tp_all > 0 THEN 0.0 END FROM c
