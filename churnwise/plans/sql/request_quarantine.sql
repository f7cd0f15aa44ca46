-- Invalid requests, once per id, with the first failing check and the first bad record.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM score_requests ORDER BY request_id),
c AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN coalesce(json_type(body, '$.records') = 'ARRAY', false) ELSE false END
              ELSE false END AS has_arr
  FROM r
), n AS (SELECT *, CASE WHEN has_arr THEN json_array_length(body, '$.records') END AS n FROM c),
e AS (
  SELECT request_id, i, json_extract(body, '$.records[' || i || ']') AS el
  FROM (SELECT request_id, body, unnest(range(0, CAST(n AS BIGINT))) AS i FROM n WHERE has_arr AND n BETWEEN 1 AND 10000)
), f AS (
  SELECT request_id,
         min(i) FILTER (WHERE json_type(el) <> 'OBJECT' OR json_type(el, '$.Contract') IS NULL OR json_type(el, '$.InternetService') IS NULL
                             OR json_type(el, '$.tenure') IS NULL OR json_type(el, '$.MonthlyCharges') IS NULL) AS first_missing,
         min(i) FILTER (WHERE json_type(el, '$.tenure') NOT IN ('BIGINT', 'UBIGINT') OR json_type(el, '$.MonthlyCharges') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                             OR json_type(el, '$.Contract') <> 'VARCHAR' OR json_type(el, '$.InternetService') <> 'VARCHAR') AS first_wrong
  FROM e GROUP BY request_id
), k AS (
  SELECT n.*, f.first_missing, f.first_wrong,
         CASE WHEN NOT is_obj THEN 'malformed_json' WHEN NOT has_arr THEN 'no_records' WHEN n = 0 THEN 'empty_records'
              WHEN n > 10000 THEN 'too_many_records' WHEN f.first_missing IS NOT NULL THEN 'missing_field'
              WHEN f.first_wrong IS NOT NULL THEN 'wrong_type' END AS reason
  FROM n LEFT JOIN f USING (request_id)
)
SELECT request_id, received_at AT TIME ZONE 'UTC' AS received_at, client, body, reason,
       CAST(CASE reason WHEN 'missing_field' THEN first_missing WHEN 'wrong_type' THEN first_wrong END AS INTEGER) AS bad_record_index
FROM k WHERE reason IS NOT NULL
