-- Listening summary per subscriber.
WITH u AS (
  SELECT msno, num_25, num_50, num_75, num_985, num_100, num_unq, total_secs,
         CASE WHEN "date" BETWEEN 10000101 AND 99991231
              THEN CAST(try_strptime(CAST("date" AS VARCHAR), '%Y%m%d') AS DATE) END AS d
  FROM user_logs WHERE msno IS NOT NULL
)
SELECT msno,
       CAST(count(*) AS BIGINT) AS log_row_count,
       CAST(count(DISTINCT d) AS BIGINT) AS log_days,
       CAST(coalesce(sum(num_25), 0) AS BIGINT) AS num_25_sum,
       CAST(coalesce(sum(num_50), 0) AS BIGINT) AS num_50_sum,
       CAST(coalesce(sum(num_75), 0) AS BIGINT) AS num_75_sum,
       CAST(coalesce(sum(num_985), 0) AS BIGINT) AS num_985_sum,
       CAST(coalesce(sum(num_100), 0) AS BIGINT) AS num_100_sum,
       CAST(coalesce(sum(num_unq), 0) AS BIGINT) AS num_unq_sum,
       coalesce(sum(total_secs), 0.0) AS total_secs_sum,
       avg(total_secs) AS total_secs_mean,
       max(d) AS last_log_date
FROM u GROUP BY msno
