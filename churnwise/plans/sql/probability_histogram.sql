-- Held-out probabilities per model and outcome in 25 equal bins over [0, 1].
WITH t AS (
  SELECT model_name, actual_churn, CAST(least(24, floor(25 * predicted_churn_probability)) AS INTEGER) AS bin
  FROM holdout_predictions WHERE split = 'test'
), g AS (SELECT DISTINCT model_name, actual_churn FROM t),
b AS (SELECT CAST(i AS INTEGER) AS bin FROM range(0, 25) r(i))
SELECT g.model_name, g.actual_churn, b.bin, CAST(b.bin AS DOUBLE) / 25 AS bin_start, CAST(b.bin + 1 AS DOUBLE) / 25 AS bin_end,
       CAST((SELECT count(*) FROM t WHERE t.model_name = g.model_name AND t.actual_churn = g.actual_churn AND t.bin = b.bin) AS BIGINT) AS rows
FROM g CROSS JOIN b
