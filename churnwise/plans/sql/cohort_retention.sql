-- Active, lost and returned subscribers per cohort, judged at the end of every month.
WITH t AS (
  SELECT DISTINCT msno, transaction_date AS paid, membership_expire_date AS expiry FROM @transaction_cleaning@
  WHERE transaction_date <> DATE '1900-01-01' AND membership_expire_date <> DATE '1900-01-01'
), m AS (SELECT msno, date_trunc('month', min(paid)) AS cohort FROM t GROUP BY msno),
days AS (SELECT unnest(generate_series((SELECT min(cohort) FROM m), (SELECT date_trunc('month', max(paid)) FROM t), INTERVAL 1 MONTH)) AS month),
state AS (
  SELECT m.msno, m.cohort, days.month, arg_max(t.expiry, (t.paid, t.expiry)) >= last_day(days.month) AS active
  FROM m JOIN days ON days.month >= m.cohort JOIN t ON t.msno = m.msno AND t.paid <= last_day(days.month)
  GROUP BY m.msno, m.cohort, days.month
), moves AS (SELECT *, lag(active) OVER (PARTITION BY msno ORDER BY month) AS before FROM state)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS month_number, count(*) AS subscribers,
       count(*) FILTER (WHERE active) AS active_subscribers, avg(CAST(active AS INTEGER)) AS retention_rate,
       count(*) FILTER (WHERE before AND NOT active) AS lost_subscribers,
       count(*) FILTER (WHERE NOT before AND active) AS returned_subscribers
FROM moves GROUP BY cohort, month
