-- Tenure per outcome in 24 equal-width bins over each outcome's own range.
WITH l AS (
  SELECT CAST(tenure AS DOUBLE) AS x,
         CASE WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') IN ('Yes', '1') THEN 1
              WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') IN ('No', '0') THEN 0 ELSE error('unknown Churn label') END AS churn
  FROM telco_customers
), r0 AS (SELECT churn, min(x) AS lo0, max(x) AS hi0 FROM l GROUP BY churn),
r AS (
  SELECT churn, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0
), rw AS (SELECT *, (hi - lo) / 24 AS w FROM r),
lb AS (SELECT l.churn, (SELECT max(i) FROM range(0, 24) g(i) WHERE l.x >= rw.lo + i * rw.w) AS bin FROM l JOIN rw USING (churn)),
b AS (SELECT CAST(i AS INTEGER) AS bin FROM range(0, 24) r(i))
SELECT CAST(rw.churn AS INTEGER) AS churn, b.bin, rw.lo + b.bin * rw.w AS bin_start, rw.lo + (b.bin + 1) * rw.w AS bin_end,
       CAST((SELECT count(*) FROM lb WHERE lb.churn = rw.churn AND lb.bin = b.bin) AS BIGINT) AS customers
FROM rw CROSS JOIN b
