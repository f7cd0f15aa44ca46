-- Held-out customers per action tier and model, every tier present.
WITH tiers(tier, suggested_action) AS (
  VALUES ('Immediate intervention', 'High-touch retention offer or priority call'),
         ('Nurture sequence', 'Targeted message, service review, or incentive test'),
         ('Monitor', 'Standard service and drift monitoring')
), t AS (
  SELECT model_name,
         CASE WHEN predicted_churn_probability >= CAST(0.50 AS DOUBLE) THEN 'Immediate intervention'
              WHEN predicted_churn_probability >= CAST(0.30 AS DOUBLE) THEN 'Nurture sequence'
              ELSE 'Monitor' END AS tier
  FROM holdout_predictions WHERE split = 'test'
), m AS (SELECT DISTINCT model_name FROM t)
SELECT m.model_name, tiers.tier, tiers.suggested_action,
       CAST((SELECT count(*) FROM t WHERE t.model_name = m.model_name AND t.tier = tiers.tier) AS BIGINT) AS customers
FROM m CROSS JOIN tiers
