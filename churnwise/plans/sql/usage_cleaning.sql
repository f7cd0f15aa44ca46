-- Listening logs with a key; yyyyMMdd dates parsed, impossible ones null.
SELECT msno,
       CASE WHEN "date" BETWEEN 10000101 AND 99991231
            THEN CAST(try_strptime(CAST("date" AS VARCHAR), '%Y%m%d') AS DATE) END AS "date",
       num_25, num_50, num_75, num_985, num_100, num_unq, total_secs
FROM user_logs
WHERE msno IS NOT NULL
