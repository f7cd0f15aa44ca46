-- The 1,000 customers with the smallest sample hash.
SELECT customerID, CAST(rk AS INTEGER) AS sample_rank FROM (
  SELECT customerID, row_number() OVER (ORDER BY CAST(('0x' || substr(md5('42:sample:' || customerID), 1, 8)) AS BIGINT), customerID) AS rk
  FROM telco_customers
) WHERE rk <= 1000
