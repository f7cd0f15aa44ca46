-- 20% test holdout by class quotas (largest remainder) and hash order within class.
WITH l AS (
  SELECT customerID,
         CASE WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') IN ('Yes', '1') THEN 1
              WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') IN ('No', '0') THEN 0 ELSE error('unknown Churn label') END AS churn,
         CAST(('0x' || substr(md5('42:split:' || customerID), 1, 8)) AS BIGINT) AS h
  FROM telco_customers
), tot AS (SELECT count(*) AS n, CAST(ceil(0.2 * count(*)) AS BIGINT) AS t FROM l),
cls AS (
  SELECT churn, count(*) AS nc, (tot.t * count(*)) // tot.n AS base, (tot.t * count(*)) % tot.n AS rem, tot.t
  FROM l CROSS JOIN tot GROUP BY churn, tot.t, tot.n
), quota AS (
  SELECT churn, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, churn DESC) <= t - sum(base) OVER () THEN 1 ELSE 0 END AS q
  FROM cls
), r AS (
  SELECT l.customerID, l.churn, row_number() OVER (PARTITION BY l.churn ORDER BY h, customerID) AS pos FROM l
)
SELECT r.customerID, CAST(r.churn AS INTEGER) AS churn, CASE WHEN r.pos <= quota.q THEN 'test' ELSE 'train' END AS split
FROM r JOIN quota USING (churn)
