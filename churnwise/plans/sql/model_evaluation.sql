-- Sixteen quality metrics per model and split at threshold 0.30.
WITH c AS (
  SELECT model_name, split,
         CAST(count(*) FILTER (WHERE actual_churn <> 1 AND NOT predicted_churn_probability >= CAST(0.30 AS DOUBLE)) AS DOUBLE) AS tn,
         CAST(count(*) FILTER (WHERE actual_churn <> 1 AND predicted_churn_probability >= CAST(0.30 AS DOUBLE)) AS DOUBLE) AS fp,
         CAST(count(*) FILTER (WHERE actual_churn = 1 AND NOT predicted_churn_probability >= CAST(0.30 AS DOUBLE)) AS DOUBLE) AS fn,
         CAST(count(*) FILTER (WHERE actual_churn = 1 AND predicted_churn_probability >= CAST(0.30 AS DOUBLE)) AS DOUBLE) AS tp,
         avg(pow(predicted_churn_probability - actual_churn, 2)) AS brier_score,
         avg(-(actual_churn * ln(least(greatest(predicted_churn_probability, 2.220446049250313e-16), 1 - 2.220446049250313e-16))
               + (1 - actual_churn) * ln(1 - least(greatest(predicted_churn_probability, 2.220446049250313e-16), 1 - 2.220446049250313e-16)))) AS log_loss
  FROM holdout_predictions GROUP BY model_name, split
), g AS (
  SELECT model_name, split, predicted_churn_probability AS p,
         CAST(sum(CASE WHEN actual_churn = 1 THEN 1 ELSE 0 END) AS DOUBLE) AS pos,
         CAST(sum(CASE WHEN actual_churn = 1 THEN 0 ELSE 1 END) AS DOUBLE) AS neg
  FROM holdout_predictions GROUP BY model_name, split, predicted_churn_probability
), cs AS (
  SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn
  FROM g WINDOW w AS (PARTITION BY model_name, split ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), rk AS (
  SELECT model_name, split,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (cp - pos + pos / 2)) / (sum(pos) * sum(neg)) END AS roc_auc,
         CASE WHEN sum(pos) > 0 THEN sum(pos * cp / (cp + cn)) / sum(pos) END AS average_precision
  FROM cs GROUP BY model_name, split
)
SELECT c.model_name, c.split, CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tp AS BIGINT) AS tp,
       CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
       ((CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END) + (CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END)) / 2 AS balanced_accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS specificity,
       CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS npv,
       CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + fp) / (tp + tn + fp + fn) END AS flagged_rate,
       rk.roc_auc, rk.average_precision, c.brier_score, c.log_loss
FROM c JOIN rk USING (model_name, split)
