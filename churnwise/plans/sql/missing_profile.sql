-- Missing cells per raw customer column before and after cleaning; blank total charges count as missing.
WITH raw_counts AS (
  SELECT count(*) - count(COLUMNS(* EXCLUDE (TotalCharges))),
         count(*) FILTER (WHERE TotalCharges IS NULL OR regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') = '') AS TotalCharges
  FROM telco_customers
), clean_counts AS (
  SELECT count(*) - count(COLUMNS(*)) FROM @customer_features@
), raw AS (SELECT k AS column_name, x AS missing_raw FROM (UNPIVOT raw_counts ON COLUMNS(*) INTO NAME k VALUE x)),
clean AS (SELECT k AS column_name, x AS missing_clean FROM (UNPIVOT clean_counts ON COLUMNS(*) INTO NAME k VALUE x))
SELECT column_name, CAST(missing_raw AS BIGINT) AS missing_raw, CAST(coalesce(missing_clean, 0) AS BIGINT) AS missing_clean,
       CAST(row_number() OVER (ORDER BY missing_raw DESC, column_name) AS INTEGER) AS rank
FROM raw LEFT JOIN clean USING (column_name) WHERE missing_raw > 0
