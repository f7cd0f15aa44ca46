-- The twelve engineered predictors most correlated with churn.
WITH f AS (SELECT * FROM @customer_features@),
u AS (UNPIVOT (SELECT * EXCLUDE (customerID) FROM f) ON COLUMNS(* EXCLUDE (Churn)) INTO NAME feature VALUE x),
c AS (
  SELECT feature, count(*) AS n, covar_pop(CAST(x AS DOUBLE), CAST(Churn AS DOUBLE)) AS cv,
         stddev_pop(CAST(x AS DOUBLE)) AS sx, stddev_pop(CAST(Churn AS DOUBLE)) AS sy
  FROM u WHERE x IS NOT NULL GROUP BY feature
), r AS (
  SELECT feature, cv / (sx * sy) AS correlation FROM c WHERE n >= 2 AND sx > 0 AND sy > 0
)
SELECT feature, correlation, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY abs(correlation) DESC, feature) AS rk FROM r
) WHERE rk <= 12
