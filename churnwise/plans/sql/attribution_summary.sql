-- Model inputs by mean absolute linear attribution.
WITH r AS (SELECT * FROM @attribution_rows@),
s AS (SELECT feature, avg(abs(attribution)) AS mean_abs_attribution FROM r GROUP BY feature)
SELECT feature, mean_abs_attribution, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY mean_abs_attribution DESC, feature) AS rk FROM s
) WHERE rk <= 20
