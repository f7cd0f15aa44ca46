-- ROC-AUC (ties one half) and average precision (step sum) per model and split.
WITH g AS (
  SELECT model_name, split, predicted_churn_probability AS p,
         CAST(sum(CASE WHEN actual_churn = 1 THEN 1 ELSE 0 END) AS DOUBLE) AS pos,
         CAST(sum(CASE WHEN actual_churn = 1 THEN 0 ELSE 1 END) AS DOUBLE) AS neg
  FROM holdout_predictions GROUP BY model_name, split, predicted_churn_probability
), c AS (
  SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn
  FROM g WINDOW w AS (PARTITION BY model_name, split ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT model_name, split,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (cp - pos + pos / 2)) / (sum(pos) * sum(neg)) END AS roc_auc,
       CASE WHEN sum(pos) > 0 THEN sum(pos * cp / (cp + cn)) / sum(pos) END AS average_precision
FROM c GROUP BY model_name, split
