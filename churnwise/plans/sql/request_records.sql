-- One typed row per record of each request holding 1 to 10,000 records; wrong JSON types give null.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, body FROM score_requests ORDER BY request_id),
c AS (
  SELECT request_id, body,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN coalesce(json_type(body, '$.records') = 'ARRAY', false) ELSE false END
              ELSE false END AS has_arr
  FROM r
), ok AS (
  SELECT request_id, body, n FROM (SELECT *, CASE WHEN has_arr THEN json_array_length(body, '$.records') END AS n FROM c)
  WHERE n BETWEEN 1 AND 10000
), e AS (
  SELECT request_id, i, json_extract(body, '$.records[' || i || ']') AS el
  FROM (SELECT request_id, body, unnest(range(0, CAST(n AS BIGINT))) AS i FROM ok)
)
SELECT request_id, CAST(i AS INTEGER) AS record_index,
       CASE WHEN json_type(el, '$.customerID') = 'VARCHAR' THEN json_extract_string(el, '$.customerID') END AS customerID,
       CASE WHEN json_type(el, '$.gender') = 'VARCHAR' THEN json_extract_string(el, '$.gender') END AS gender,
       CASE WHEN json_type(el, '$.SeniorCitizen') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(el, '$.SeniorCitizen') AS INTEGER) END AS SeniorCitizen,
       CASE WHEN json_type(el, '$.Partner') = 'VARCHAR' THEN json_extract_string(el, '$.Partner') END AS Partner,
       CASE WHEN json_type(el, '$.Dependents') = 'VARCHAR' THEN json_extract_string(el, '$.Dependents') END AS Dependents,
       CASE WHEN json_type(el, '$.tenure') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(el, '$.tenure') AS INTEGER) END AS tenure,
       CASE WHEN json_type(el, '$.PhoneService') = 'VARCHAR' THEN json_extract_string(el, '$.PhoneService') END AS PhoneService,
       CASE WHEN json_type(el, '$.MultipleLines') = 'VARCHAR' THEN json_extract_string(el, '$.MultipleLines') END AS MultipleLines,
       CASE WHEN json_type(el, '$.InternetService') = 'VARCHAR' THEN json_extract_string(el, '$.InternetService') END AS InternetService,
       CASE WHEN json_type(el, '$.OnlineSecurity') = 'VARCHAR' THEN json_extract_string(el, '$.OnlineSecurity') END AS OnlineSecurity,
       CASE WHEN json_type(el, '$.OnlineBackup') = 'VARCHAR' THEN json_extract_string(el, '$.OnlineBackup') END AS OnlineBackup,
       CASE WHEN json_type(el, '$.DeviceProtection') = 'VARCHAR' THEN json_extract_string(el, '$.DeviceProtection') END AS DeviceProtection,
       CASE WHEN json_type(el, '$.TechSupport') = 'VARCHAR' THEN json_extract_string(el, '$.TechSupport') END AS TechSupport,
       CASE WHEN json_type(el, '$.StreamingTV') = 'VARCHAR' THEN json_extract_string(el, '$.StreamingTV') END AS StreamingTV,
       CASE WHEN json_type(el, '$.StreamingMovies') = 'VARCHAR' THEN json_extract_string(el, '$.StreamingMovies') END AS StreamingMovies,
       CASE WHEN json_type(el, '$.Contract') = 'VARCHAR' THEN json_extract_string(el, '$.Contract') END AS Contract,
       CASE WHEN json_type(el, '$.PaperlessBilling') = 'VARCHAR' THEN json_extract_string(el, '$.PaperlessBilling') END AS PaperlessBilling,
       CASE WHEN json_type(el, '$.PaymentMethod') = 'VARCHAR' THEN json_extract_string(el, '$.PaymentMethod') END AS PaymentMethod,
       CASE WHEN json_type(el, '$.MonthlyCharges') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(el, '$.MonthlyCharges') AS DOUBLE) END AS MonthlyCharges,
       CASE WHEN json_type(el, '$.TotalCharges') = 'VARCHAR' THEN json_extract_string(el, '$.TotalCharges') END AS TotalCharges
FROM e
