-- Per-outcome density of held-out probabilities over 20 bins shared by both outcomes.
WITH t AS (SELECT model_name, actual_churn, predicted_churn_probability AS p FROM holdout_predictions WHERE split = 'test'),
r0 AS (SELECT model_name, min(p) AS lo0, max(p) AS hi0 FROM t GROUP BY model_name),
r AS (
  SELECT model_name, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM r0
), rw AS (SELECT *, (hi - lo) / 20 AS w FROM r),
tb AS (
  SELECT t.model_name, t.actual_churn,
         (SELECT max(i) FROM range(0, 20) g(i) WHERE t.p >= rw.lo + i * rw.w) AS bin
  FROM t JOIN rw USING (model_name)
), n AS (SELECT model_name, actual_churn, count(*) AS n FROM t GROUP BY model_name, actual_churn),
b AS (SELECT CAST(i AS INTEGER) AS bin FROM range(0, 20) r(i))
SELECT n.model_name, n.actual_churn, b.bin, rw.lo + b.bin * rw.w AS bin_start, rw.lo + (b.bin + 1) * rw.w AS bin_end,
       CAST(coalesce(c.rows, 0) AS BIGINT) AS rows, coalesce(c.rows, 0) / (n.n * rw.w) AS density
FROM n CROSS JOIN b JOIN rw ON rw.model_name = n.model_name
LEFT JOIN (SELECT model_name, actual_churn, bin, count(*) AS rows FROM tb GROUP BY ALL) c
  ON c.model_name = n.model_name AND c.actual_churn = n.actual_churn AND c.bin = b.bin
