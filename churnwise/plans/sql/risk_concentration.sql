-- Cumulative predicted risk against the share of held-out customers contacted.
WITH r AS (
  SELECT model_name,
         row_number() OVER w AS rk,
         sum(predicted_churn_probability) OVER w AS s,
         count(*) OVER (PARTITION BY model_name) AS n,
         sum(predicted_churn_probability) OVER (PARTITION BY model_name) AS total
  FROM holdout_predictions WHERE split = 'test'
  WINDOW w AS (PARTITION BY model_name ORDER BY predicted_churn_probability DESC, customerID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT model_name, CAST(rk AS BIGINT) AS risk_rank, CAST(rk AS DOUBLE) / n AS contacted_share, s AS cumulative_risk,
       CASE WHEN total <> 0 THEN s / total END AS cumulative_risk_share
FROM r
