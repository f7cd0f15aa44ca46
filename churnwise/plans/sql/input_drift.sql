-- Largest difference of cumulative shares for numbers, total variation for texts, between known and incoming customers.
WITH both_sides AS (
  SELECT 0 AS side, * EXCLUDE (customerID, Churn) FROM telco_customers
  UNION ALL BY NAME
  SELECT 1 AS side, * EXCLUDE (request_id, record_index, customerID) FROM @request_records@
), cells AS (
  SELECT side, feature, feature IN ('SeniorCitizen', 'tenure', 'MonthlyCharges', 'TotalCharges') AS is_number, value
  FROM (SELECT side, COLUMNS(* EXCLUDE side)::VARCHAR FROM both_sides) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE side)))
), typed AS (
  SELECT side, feature, is_number, CASE WHEN is_number THEN TRY_CAST(trim(value) AS DOUBLE) END AS x, CASE WHEN NOT is_number THEN value END AS t FROM cells
), sizes AS (
  SELECT feature, count(*) FILTER (WHERE side = 0 AND (x IS NOT NULL OR t IS NOT NULL)) AS b,
         count(*) FILTER (WHERE side = 1 AND (x IS NOT NULL OR t IS NOT NULL)) AS i, count(*) FILTER (WHERE side = 1) AS all_incoming
  FROM typed GROUP BY feature
), counted AS (
  SELECT feature, x, t, count(*) FILTER (WHERE side = 0) AS nb, count(*) FILTER (WHERE side = 1) AS ni
  FROM typed WHERE x IS NOT NULL OR t IS NOT NULL GROUP BY ALL
), gaps AS (
  SELECT feature, x, abs(nb / nullif(b, 0) - ni / nullif(i, 0)) AS own,
         abs(sum(nb) OVER w / nullif(b, 0) - sum(ni) OVER w / nullif(i, 0)) AS up_to
  FROM counted JOIN sizes USING (feature) WINDOW w AS (PARTITION BY feature ORDER BY x, t)
), drift AS (SELECT feature, CASE WHEN count(x) > 0 THEN max(up_to) ELSE sum(own) / 2 END AS drift FROM gaps GROUP BY feature)
SELECT feature, b AS base_rows, i AS incoming_rows, (all_incoming - i) / nullif(all_incoming, 0) AS incoming_missing_share, drift
FROM sizes LEFT JOIN drift USING (feature)
