-- Mean score and observed rate in ten quantile bins; a score on an edge goes to the lower bin.
WITH e AS (
  SELECT model_name, split,
         quantile_cont(predicted_churn_probability, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
  FROM holdout_predictions GROUP BY model_name, split
), b AS (
  SELECT h.model_name, h.split, h.predicted_churn_probability AS p, h.actual_churn AS y,
         CAST(len(list_filter(e.edges, lambda x: x < h.predicted_churn_probability)) AS INTEGER) AS bin
  FROM holdout_predictions h JOIN e USING (model_name, split)
)
SELECT model_name, split, bin, CAST(count(*) AS BIGINT) AS rows, avg(p) AS mean_predicted, avg(CAST(y AS DOUBLE)) AS observed_rate
FROM b GROUP BY model_name, split, bin
