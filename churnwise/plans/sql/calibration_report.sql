-- Held-out ROC-AUC, Brier score and log loss per model.
WITH t AS (SELECT * FROM holdout_predictions WHERE split = 'test'),
g AS (
  SELECT model_name, predicted_churn_probability AS p,
         CAST(sum(CASE WHEN actual_churn = 1 THEN 1 ELSE 0 END) AS DOUBLE) AS pos,
         CAST(sum(CASE WHEN actual_churn = 1 THEN 0 ELSE 1 END) AS DOUBLE) AS neg
  FROM t GROUP BY model_name, predicted_churn_probability
), cs AS (
  SELECT *, sum(pos) OVER (PARTITION BY model_name ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cp FROM g
), rk AS (
  SELECT model_name, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (cp - pos + pos / 2)) / (sum(pos) * sum(neg)) END AS roc_auc
  FROM cs GROUP BY model_name
), l AS (
  SELECT model_name, count(*) AS test_rows, avg(pow(predicted_churn_probability - actual_churn, 2)) AS brier_score,
         avg(-(actual_churn * ln(least(greatest(predicted_churn_probability, 2.220446049250313e-16), 1 - 2.220446049250313e-16))
               + (1 - actual_churn) * ln(1 - least(greatest(predicted_churn_probability, 2.220446049250313e-16), 1 - 2.220446049250313e-16)))) AS log_loss
  FROM t GROUP BY model_name
)
SELECT l.model_name, CAST(l.test_rows AS BIGINT) AS test_rows, rk.roc_auc, l.brier_score, l.log_loss FROM l JOIN rk USING (model_name)
