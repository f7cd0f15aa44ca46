-- Churn rate of labelled subscribers per profile segment (city, sign-up channel, gender).
WITH f AS (SELECT * FROM @subscriber_features@),
s AS (
  SELECT 'city' AS segment, CAST(city AS VARCHAR) AS value, Churn FROM f
  UNION ALL SELECT 'registered_via', CAST(registered_via AS VARCHAR), Churn FROM f
  UNION ALL SELECT 'gender', gender, Churn FROM f
)
SELECT segment, value, CAST(count(*) AS BIGINT) AS subscribers, CAST(sum(Churn) AS BIGINT) AS churners,
       avg(CAST(Churn AS DOUBLE)) AS churn_rate
FROM s GROUP BY segment, value
