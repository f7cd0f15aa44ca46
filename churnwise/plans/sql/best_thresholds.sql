-- Top ten out-of-fold thresholds by F1 per model, lowest threshold first on ties.
WITH grid AS (SELECT CAST(i AS DOUBLE) / CAST(100 AS DOUBLE) AS t FROM range(5, 96) r(i)),
c AS (
  SELECT h.model_name, grid.t,
         CAST(count(*) FILTER (WHERE actual_churn <> 1 AND predicted_churn_probability >= grid.t) AS DOUBLE) AS fp,
         CAST(count(*) FILTER (WHERE actual_churn = 1 AND NOT predicted_churn_probability >= grid.t) AS DOUBLE) AS fn,
         CAST(count(*) FILTER (WHERE actual_churn = 1 AND predicted_churn_probability >= grid.t) AS DOUBLE) AS tp
  FROM holdout_predictions h CROSS JOIN grid WHERE h.split = 'oof' GROUP BY h.model_name, grid.t
), m AS (
  SELECT model_name, t AS threshold,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM c
)
SELECT model_name, CAST(rk AS INTEGER) AS rank, threshold, f1, precision, recall FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) AS rk FROM m
) WHERE rk <= 10
