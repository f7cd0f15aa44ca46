-- Per model: contact the top 20% of held-out customers by risk and value the campaign.
WITH r AS (
  SELECT model_name, predicted_churn_probability AS p,
         row_number() OVER (PARTITION BY model_name ORDER BY predicted_churn_probability DESC, customerID) AS rk,
         count(*) OVER (PARTITION BY model_name) AS n
  FROM holdout_predictions WHERE split = 'test'
), k AS (
  SELECT model_name, n, greatest(1, CAST(floor(CAST(n AS DOUBLE) * CAST(0.20 AS DOUBLE)) AS BIGINT)) AS k,
         sum(p) FILTER (WHERE rk <= greatest(1, CAST(floor(CAST(n AS DOUBLE) * CAST(0.20 AS DOUBLE)) AS BIGINT))) AS s
  FROM r GROUP BY model_name, n
)
SELECT model_name, CAST(n AS BIGINT) AS test_customers, CAST(k AS BIGINT) AS targeted, CAST(k AS DOUBLE) / n AS coverage,
       s * 0.25 AS expected_saved_customers, CAST(5 * k AS DOUBLE) AS contact_cost, s * 0.25 * 200 AS protected_value,
       s * 0.25 * 200 - 5 * k AS expected_net_value, CAST(0.25 AS DOUBLE) AS save_rate, CAST(200 AS DOUBLE) AS customer_value,
       CAST(5 AS DOUBLE) AS contact_cost_per_customer
FROM k
