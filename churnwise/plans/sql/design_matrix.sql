-- Preprocessed features of every customer in long form: numerics median-filled and standardised,
-- categoricals mode-filled and one-hot coded over their sorted levels; statistics from all rows.
WITH l AS (SELECT * FROM @customer_load@),
nv AS (
  SELECT customerID, 'SeniorCitizen' AS col, 0 AS ord, CAST(SeniorCitizen AS DOUBLE) AS x FROM l
  UNION ALL SELECT customerID, 'tenure' AS col, 1 AS ord, CAST(tenure AS DOUBLE) AS x FROM l
  UNION ALL SELECT customerID, 'MonthlyCharges' AS col, 2 AS ord, CAST(MonthlyCharges AS DOUBLE) AS x FROM l
  UNION ALL SELECT customerID, 'TotalCharges' AS col, 3 AS ord, CAST(TotalCharges AS DOUBLE) AS x FROM l
), med AS (SELECT col, ord, quantile_cont(x, 0.5) AS med FROM nv GROUP BY col, ord),
nf AS (SELECT nv.customerID, nv.col, nv.ord, coalesce(nv.x, med.med) AS x FROM nv JOIN med USING (col, ord)),
mom AS (SELECT col, avg(x) AS mu, stddev_pop(x) AS sd FROM nf GROUP BY col),
cv AS (
  SELECT customerID, 'gender' AS col, 0 AS ord, CAST(gender AS VARCHAR) AS x FROM l
  UNION ALL SELECT customerID, 'Partner' AS col, 1 AS ord, CAST(Partner AS VARCHAR) AS x FROM l
  UNION ALL SELECT customerID, 'Dependents' AS col, 2 AS ord, CAST(Dependents AS VARCHAR) AS x FROM l
  UNION ALL SELECT customerID, 'PhoneService' AS col, 3 AS ord, CAST(PhoneService AS VARCHAR) AS x FROM l
  UNION ALL SELECT customerID, 'MultipleLines' AS col, 4 AS ord, CAST(MultipleLines AS VARCHAR) AS x FROM l
  UNION ALL SELECT customerID, 'InternetService' AS col, 5 AS ord, CAST(InternetService AS VARCHAR) AS x FROM l
  UNION ALL SELECT customerID, 'OnlineSecurity' AS col, 6 AS ord, CAST(OnlineSecurity AS VARCHAR) AS x FROM l
  UNION ALL SELECT customerID, 'OnlineBackup' AS col, 7 AS ord, CAST(OnlineBackup AS VARCHAR) AS x FROM l
  UNION ALL SELECT customerID, 'DeviceProtection' AS col, 8 AS ord, CAST(DeviceProtection AS VARCHAR) AS x FROM l
  UNION ALL SELECT customerID, 'TechSupport' AS col, 9 AS ord, CAST(TechSupport AS VARCHAR) AS x FROM l
  UNION ALL SELECT customerID, 'StreamingTV' AS col, 10 AS ord, CAST(StreamingTV AS VARCHAR) AS x FROM l
  UNION ALL SELECT customerID, 'StreamingMovies' AS col, 11 AS ord, CAST(StreamingMovies AS VARCHAR) AS x FROM l
  UNION ALL SELECT customerID, 'Contract' AS col, 12 AS ord, CAST(Contract AS VARCHAR) AS x FROM l
  UNION ALL SELECT customerID, 'PaperlessBilling' AS col, 13 AS ord, CAST(PaperlessBilling AS VARCHAR) AS x FROM l
  UNION ALL SELECT customerID, 'PaymentMethod' AS col, 14 AS ord, CAST(PaymentMethod AS VARCHAR) AS x FROM l
), freq AS (SELECT col, x, count(*) AS n FROM cv WHERE x IS NOT NULL GROUP BY col, x),
mode AS (SELECT col, x AS mode FROM (SELECT *, row_number() OVER (PARTITION BY col ORDER BY n DESC, x) AS rk FROM freq) WHERE rk = 1),
lev AS (
  SELECT f.col, f.x AS level, c.ord,
         3 + row_number() OVER (ORDER BY c.ord, f.x) AS idx
  FROM (SELECT DISTINCT col, x FROM freq) f JOIN (SELECT DISTINCT col, ord FROM cv) c USING (col)
)
SELECT nf.customerID, 'num__' || nf.col AS feature, CAST(nf.ord AS INTEGER) AS feature_index,
       (nf.x - mom.mu) / CASE WHEN mom.sd > 0 THEN mom.sd ELSE 1 END AS value
FROM nf JOIN mom USING (col)
UNION ALL
SELECT cv.customerID, 'cat__' || lev.col || '_' || lev.level, CAST(lev.idx AS INTEGER),
       CASE WHEN coalesce(cv.x, mode.mode) = lev.level THEN 1.0 ELSE 0.0 END
FROM cv JOIN mode USING (col) JOIN lev ON lev.col = cv.col
