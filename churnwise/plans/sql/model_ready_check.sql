-- Training readiness of the engineered table: nulls, non-numeric predictors, predictor count.
WITH f AS (SELECT * FROM @customer_features@),
d AS (SELECT column_name, column_type FROM (DESCRIBE SELECT * FROM @customer_features@) WHERE column_name NOT IN ('customerID', 'Churn')),
null_counts AS (SELECT count(*) - count(COLUMNS(* EXCLUDE (customerID))) FROM f),
nulls AS (SELECT sum(x) AS n FROM (UNPIVOT null_counts ON COLUMNS(*) INTO NAME k VALUE x))
SELECT 'null_cells' AS "check", CAST(n AS BIGINT) AS observed, CAST(0 AS BIGINT) AS expected, n = 0 AS passed FROM nulls
UNION ALL
SELECT 'non_numeric_predictors', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT), count(*) = 0
FROM d WHERE column_type NOT IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'FLOAT', 'DOUBLE') AND column_type NOT LIKE 'DECIMAL%'
UNION ALL
SELECT 'predictor_count', CAST(count(*) AS BIGINT), CAST(32 AS BIGINT), count(*) = 32 FROM d
