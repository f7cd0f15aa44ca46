-- Held-out churn rate, lift and cumulative capture per risk decile and model.
WITH r AS (
  SELECT model_name, actual_churn,
         row_number() OVER (PARTITION BY model_name ORDER BY predicted_churn_probability DESC, customerID) AS rk,
         count(*) OVER (PARTITION BY model_name) AS n,
         sum(actual_churn) OVER (PARTITION BY model_name) AS total_churners
  FROM holdout_predictions WHERE split = 'test'
), d AS (
  SELECT model_name, CAST(ceil(10.0 * rk / n) AS INTEGER) AS decile, count(*) AS customers,
         sum(actual_churn) AS churners, any_value(n) AS n, any_value(total_churners) AS total_churners
  FROM r GROUP BY model_name, CAST(ceil(10.0 * rk / n) AS INTEGER)
)
SELECT model_name, decile, CAST(customers AS BIGINT) AS customers, CAST(churners AS BIGINT) AS churners,
       CAST(churners AS DOUBLE) / customers AS churn_rate,
       CASE WHEN total_churners <> 0 THEN (CAST(churners AS DOUBLE) / customers) / (CAST(total_churners AS DOUBLE) / n) END AS lift,
       CASE WHEN total_churners <> 0 THEN CAST(sum(churners) OVER (PARTITION BY model_name ORDER BY decile ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / total_churners END AS captured_share
FROM d
