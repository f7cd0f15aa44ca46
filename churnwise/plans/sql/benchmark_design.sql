-- Subscriber features for the benchmark: gender dummies with a missing level, non-finite numbers set to 0.
WITH f AS (SELECT * FROM @subscriber_features@)
SELECT msno, Churn,
       CASE WHEN isfinite(CAST(COLUMNS(* EXCLUDE (msno, Churn, gender)) AS DOUBLE))
            THEN CAST(COLUMNS(* EXCLUDE (msno, Churn, gender)) AS DOUBLE) ELSE 0.0 END,
       CAST(gender IS NOT DISTINCT FROM 'female' AS INTEGER) AS gender_female,
       CAST(gender IS NOT DISTINCT FROM 'male' AS INTEGER) AS gender_male,
       CAST(gender IS NULL AS INTEGER) AS gender_nan
FROM f
