-- Scored rows of valid requests and one 'invalid' row per invalid request.
WITH q AS (SELECT request_id FROM @request_quarantine@),
r AS (SELECT DISTINCT ON (request_id) * FROM score_requests ORDER BY request_id),
valid AS (SELECT r.*, json_array_length(body, '$.records') AS n FROM r WHERE request_id NOT IN (SELECT request_id FROM q)),
e AS (
  SELECT request_id, received_at, i, json_extract(body, '$.records[' || i || ']') AS el
  FROM (SELECT request_id, received_at, body, unnest(range(0, CAST(n AS BIGINT))) AS i FROM valid)
), s AS (
  SELECT *, 1 / (1 + exp(-(-1.5 + 1.2 * CASE WHEN json_extract_string(el, '$.Contract') = 'Month-to-month' THEN 1 ELSE 0 END
                           + 0.8 * CASE WHEN json_extract_string(el, '$.InternetService') = 'Fiber optic' THEN 1 ELSE 0 END
                           - 0.03 * CAST(json_extract(el, '$.tenure') AS DOUBLE) + 0.01 * CAST(json_extract(el, '$.MonthlyCharges') AS DOUBLE)))) AS p
  FROM e
)
SELECT request_id, received_at AT TIME ZONE 'UTC' AS received_at, CAST(i AS INTEGER) AS record_index,
       CASE WHEN json_type(el, '$.customerID') = 'VARCHAR' THEN json_extract_string(el, '$.customerID') END AS customerID,
       'ok' AS status, p AS predicted_churn_probability, CAST(p >= 0.5 AS INTEGER) AS predicted_churn,
       'telco-churn' AS model_name, 'fixed-1' AS model_version
FROM s
UNION ALL
SELECT r.request_id, r.received_at AT TIME ZONE 'UTC', CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), 'invalid', CAST(NULL AS DOUBLE),
       CAST(NULL AS INTEGER), 'telco-churn', 'fixed-1'
FROM r WHERE r.request_id IN (SELECT request_id FROM q)
