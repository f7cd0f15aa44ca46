-- TN, FP, FN, TP per model and split, flagging p >= 0.30.
SELECT model_name, split, CAST(0.30 AS DOUBLE) AS threshold,
       CAST(count(*) FILTER (WHERE actual_churn <> 1 AND NOT predicted_churn_probability >= CAST(0.30 AS DOUBLE)) AS BIGINT) AS tn,
       CAST(count(*) FILTER (WHERE actual_churn <> 1 AND predicted_churn_probability >= CAST(0.30 AS DOUBLE)) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE actual_churn = 1 AND NOT predicted_churn_probability >= CAST(0.30 AS DOUBLE)) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE actual_churn = 1 AND predicted_churn_probability >= CAST(0.30 AS DOUBLE)) AS BIGINT) AS tp
FROM holdout_predictions GROUP BY model_name, split
