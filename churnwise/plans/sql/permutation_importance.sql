-- Fall in ROC-AUC when one input is shuffled by a hash permutation.
WITH base AS (
  SELECT customerID, Contract, InternetService, tenure, MonthlyCharges,
         CASE WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') IN ('Yes', '1') THEN 1
              WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') IN ('No', '0') THEN 0 ELSE error('unknown Churn label') END AS y,
         row_number() OVER (ORDER BY customerID) AS pos
  FROM telco_customers
), dc AS (SELECT row_number() OVER (ORDER BY CAST(('0x' || substr(md5('42:perm:Contract:' || customerID), 1, 8)) AS BIGINT), customerID) AS pos, Contract AS d FROM base),
di AS (SELECT row_number() OVER (ORDER BY CAST(('0x' || substr(md5('42:perm:InternetService:' || customerID), 1, 8)) AS BIGINT), customerID) AS pos, InternetService AS d FROM base),
dt AS (SELECT row_number() OVER (ORDER BY CAST(('0x' || substr(md5('42:perm:tenure:' || customerID), 1, 8)) AS BIGINT), customerID) AS pos, tenure AS d FROM base),
dm AS (SELECT row_number() OVER (ORDER BY CAST(('0x' || substr(md5('42:perm:MonthlyCharges:' || customerID), 1, 8)) AS BIGINT), customerID) AS pos, MonthlyCharges AS d FROM base),
inputs AS (
  SELECT '__baseline__' AS feature, y, Contract AS c, InternetService AS i, tenure AS t, MonthlyCharges AS m FROM base
  UNION ALL SELECT 'Contract', y, dc.d, InternetService, tenure, MonthlyCharges FROM base JOIN dc USING (pos)
  UNION ALL SELECT 'InternetService', y, Contract, di.d, tenure, MonthlyCharges FROM base JOIN di USING (pos)
  UNION ALL SELECT 'tenure', y, Contract, InternetService, dt.d, MonthlyCharges FROM base JOIN dt USING (pos)
  UNION ALL SELECT 'MonthlyCharges', y, Contract, InternetService, tenure, dm.d FROM base JOIN dm USING (pos)
), s AS (
  SELECT feature, y, 1 / (1 + exp(-(-1.5 + 1.2 * CASE WHEN c = 'Month-to-month' THEN 1 ELSE 0 END
                                   + 0.8 * CASE WHEN i = 'Fiber optic' THEN 1 ELSE 0 END - 0.03 * t + 0.01 * m))) AS p
  FROM inputs
), g AS (
  SELECT feature, p, CAST(sum(y) AS DOUBLE) AS pos, CAST(sum(1 - y) AS DOUBLE) AS neg FROM s GROUP BY feature, p
), cs AS (
  SELECT *, sum(pos) OVER (PARTITION BY feature ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cp FROM g
), auc AS (
  SELECT feature, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (cp - pos + pos / 2)) / (sum(pos) * sum(neg)) END AS roc_auc
  FROM cs GROUP BY feature
), out AS (
  SELECT a.feature, b.roc_auc AS baseline_auc, a.roc_auc AS permuted_auc, b.roc_auc - a.roc_auc AS importance_mean, 0.0 AS importance_std
  FROM auc a CROSS JOIN (SELECT roc_auc FROM auc WHERE feature = '__baseline__') b WHERE a.feature <> '__baseline__'
)
SELECT *, CAST(row_number() OVER (ORDER BY importance_mean DESC, feature) AS INTEGER) AS rank FROM out
