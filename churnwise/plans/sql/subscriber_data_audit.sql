-- Rows of the subscriber tables that break each rule.
WITH checks AS (
  SELECT 'subscriber_labels' AS table_name, unnest([
    ('missing_id', count(*), count(*) FILTER (WHERE msno IS NULL)),
    ('repeated_row', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriber_labels))),
    ('no_profile', count(*), count(*) FILTER (WHERE msno NOT IN (SELECT msno FROM member_profiles WHERE msno IS NOT NULL))),
    ('no_transactions', count(*), count(*) FILTER (WHERE msno NOT IN (SELECT msno FROM payment_transactions WHERE msno IS NOT NULL))),
    ('no_logs', count(*), count(*) FILTER (WHERE msno NOT IN (SELECT msno FROM user_logs WHERE msno IS NOT NULL)))]) AS c
  FROM subscriber_labels
  UNION ALL
  SELECT 'member_profiles', unnest([
    ('missing_id', count(*), count(*) FILTER (WHERE msno IS NULL)),
    ('repeated_row', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM member_profiles))),
    ('repeated_id', count(*), count(*) FILTER (WHERE msno IS NOT NULL AND load_seq > first_seq)),
    ('age_out_of_range', count(*), count(*) FILTER (WHERE bd < 1 OR bd > 100)),
    ('bad_date', count(*), count(*) FILTER (WHERE registration_init_time IS NOT NULL AND (registration_init_time = 19000101
      OR registration_init_time NOT BETWEEN 10000101 AND 99991231 OR try_strptime(CAST(registration_init_time AS VARCHAR), '%Y%m%d') IS NULL)))])
  FROM (SELECT *, min(load_seq) OVER (PARTITION BY msno) AS first_seq FROM member_profiles)
  UNION ALL
  SELECT 'payment_transactions', unnest([
    ('missing_id', count(*), count(*) FILTER (WHERE msno IS NULL)),
    ('repeated_row', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_transactions))),
    ('bad_date', count(*), count(*) FILTER (WHERE
      (transaction_date IS NOT NULL AND (transaction_date = 19000101 OR transaction_date NOT BETWEEN 10000101 AND 99991231
        OR try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d') IS NULL))
      OR (membership_expire_date IS NOT NULL AND (membership_expire_date = 19000101 OR membership_expire_date NOT BETWEEN 10000101 AND 99991231
        OR try_strptime(CAST(membership_expire_date AS VARCHAR), '%Y%m%d') IS NULL))))])
  FROM payment_transactions
  UNION ALL
  SELECT 'user_logs', unnest([
    ('missing_id', count(*), count(*) FILTER (WHERE msno IS NULL)),
    ('repeated_row', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_logs))),
    ('bad_date', count(*), count(*) FILTER (WHERE date IS NOT NULL AND (date = 19000101 OR date NOT BETWEEN 10000101 AND 99991231
      OR try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NULL))),
    ('negative_seconds', count(*), count(*) FILTER (WHERE total_secs < 0))])
  FROM user_logs
)
SELECT table_name, c[1] AS "check", CAST(c[2] AS BIGINT) AS rows_checked, CAST(c[3] AS BIGINT) AS violations,
       CAST(c[3] AS DOUBLE) / nullif(c[2], 0) AS violation_share
FROM checks
