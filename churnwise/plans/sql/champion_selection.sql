-- Models ranked by mean out-of-fold average precision across folds.
WITH g AS (
  SELECT model_name, fold, predicted_churn_probability AS p,
         CAST(sum(CASE WHEN actual_churn = 1 THEN 1 ELSE 0 END) AS DOUBLE) AS pos,
         CAST(sum(CASE WHEN actual_churn = 1 THEN 0 ELSE 1 END) AS DOUBLE) AS neg
  FROM holdout_predictions WHERE split = 'oof' GROUP BY model_name, fold, predicted_churn_probability
), cs AS (
  SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn
  FROM g WINDOW w AS (PARTITION BY model_name, fold ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), f AS (
  SELECT model_name, fold, CASE WHEN sum(pos) > 0 THEN sum(pos * cp / (cp + cn)) / sum(pos) END AS ap
  FROM cs GROUP BY model_name, fold
), m AS (
  SELECT model_name, avg(ap) AS validation_pr_auc_mean, stddev_pop(ap) AS validation_pr_auc_std FROM f GROUP BY model_name
)
SELECT model_name, validation_pr_auc_mean, validation_pr_auc_std,
       CAST(row_number() OVER (ORDER BY validation_pr_auc_mean DESC NULLS LAST, model_name) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY validation_pr_auc_mean DESC NULLS LAST, model_name) = 1 AS is_champion
FROM m
