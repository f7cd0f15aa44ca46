-- Held-out quality per model and customer group; the area under the curve from ranks with ties shared.
WITH r AS (
  SELECT p.model_name, a.attribute, a.group_value, p.actual_churn AS y, p.predicted_churn_probability AS p
  FROM holdout_predictions p JOIN (
    SELECT customerID, 'gender' AS attribute, gender AS group_value FROM telco_customers
    UNION ALL SELECT customerID, 'SeniorCitizen', CAST(SeniorCitizen AS VARCHAR) FROM telco_customers
    UNION ALL SELECT customerID, 'Partner', Partner FROM telco_customers
    UNION ALL SELECT customerID, 'Dependents', Dependents FROM telco_customers
  ) a USING (customerID)
  WHERE p.split = 'test'
), k AS (
  SELECT *, rank() OVER (PARTITION BY model_name, attribute, group_value ORDER BY p)
            + (count(*) OVER (PARTITION BY model_name, attribute, group_value, p) - 1) / 2.0 AS place,
         CAST(p >= CAST(0.30 AS DOUBLE) AS INTEGER) AS flagged
  FROM r
)
SELECT model_name, attribute, group_value, count(*) AS customers, CAST(sum(y) AS BIGINT) AS churners, avg(y) AS churn_rate,
       avg(p) AS mean_probability, avg((p - y) * (p - y)) AS brier_score,
       CASE WHEN sum(y) > 0 AND sum(1 - y) > 0
            THEN CAST(sum(place) FILTER (WHERE y = 1) - sum(y) * (sum(y) + 1) / 2.0 AS DOUBLE) / (sum(y) * sum(1 - y)) END AS roc_auc,
       avg(flagged) AS flagged_rate, coalesce(sum(flagged * y) / nullif(sum(y), 0), 0.0) AS recall,
       coalesce(sum(flagged * y) / nullif(sum(flagged), 0), 0.0) AS precision,
       coalesce(sum(flagged * (1 - y)) / nullif(sum(1 - y), 0), 0.0) AS false_positive_rate
FROM k GROUP BY model_name, attribute, group_value
