-- One modelling row per label row, from profiles, payments and listening logs.
WITH prof AS (
  SELECT msno, city, CASE WHEN bd BETWEEN 1 AND 100 THEN bd END AS bd, gender, registered_via
  FROM member_profiles WHERE msno IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY msno ORDER BY load_seq) = 1
), t AS (
  SELECT msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid, is_auto_renew, is_cancel,
         CASE WHEN transaction_date BETWEEN 10000101 AND 99991231
              THEN CAST(try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d') AS DATE) END AS transaction_date,
         CASE WHEN membership_expire_date BETWEEN 10000101 AND 99991231
              THEN CAST(try_strptime(CAST(membership_expire_date AS VARCHAR), '%Y%m%d') AS DATE) END AS membership_expire_date
  FROM payment_transactions WHERE msno IS NOT NULL
), pay AS (
  SELECT msno, count(*) AS transaction_count, count(DISTINCT payment_method_id) AS payment_method_nunique,
         avg(payment_plan_days) AS payment_plan_days_mean, avg(plan_list_price) AS plan_list_price_mean,
         avg(actual_amount_paid) AS actual_amount_paid_mean, avg(is_auto_renew) AS auto_renew_rate,
         avg(is_cancel) AS cancel_rate, min(transaction_date) AS first_transaction_date,
         max(transaction_date) AS last_transaction_date, max(membership_expire_date) AS latest_membership_expire_date
  FROM t GROUP BY msno
), u AS (
  SELECT msno, num_25, num_50, num_75, num_985, num_100, num_unq, total_secs,
         CASE WHEN "date" BETWEEN 10000101 AND 99991231
              THEN CAST(try_strptime(CAST("date" AS VARCHAR), '%Y%m%d') AS DATE) END AS d
  FROM user_logs WHERE msno IS NOT NULL
), use AS (
  SELECT msno, count(*) AS log_row_count, count(DISTINCT d) AS log_days,
         coalesce(sum(num_25), 0) AS num_25_sum, coalesce(sum(num_50), 0) AS num_50_sum,
         coalesce(sum(num_75), 0) AS num_75_sum, coalesce(sum(num_985), 0) AS num_985_sum,
         coalesce(sum(num_100), 0) AS num_100_sum, coalesce(sum(num_unq), 0) AS num_unq_sum,
         coalesce(sum(total_secs), 0.0) AS total_secs_sum, avg(total_secs) AS total_secs_mean, max(d) AS last_log_date
  FROM u GROUP BY msno
)
SELECT l.msno, CAST(l.is_churn AS INTEGER) AS Churn, prof.city, prof.bd, prof.gender, prof.registered_via,
       CAST(pay.transaction_count AS BIGINT) AS transaction_count,
       CAST(pay.payment_method_nunique AS BIGINT) AS payment_method_nunique,
       pay.payment_plan_days_mean, pay.plan_list_price_mean, pay.actual_amount_paid_mean,
       pay.auto_renew_rate, pay.cancel_rate,
       CAST(use.log_row_count AS BIGINT) AS log_row_count, CAST(use.log_days AS BIGINT) AS log_days,
       CAST(use.num_25_sum AS BIGINT) AS num_25_sum, CAST(use.num_50_sum AS BIGINT) AS num_50_sum,
       CAST(use.num_75_sum AS BIGINT) AS num_75_sum, CAST(use.num_985_sum AS BIGINT) AS num_985_sum,
       CAST(use.num_100_sum AS BIGINT) AS num_100_sum, CAST(use.num_unq_sum AS BIGINT) AS num_unq_sum,
       use.total_secs_sum, use.total_secs_mean,
       CAST(date_diff('day', DATE '2017-01-01', pay.first_transaction_date) AS INTEGER) AS first_transaction_date_ordinal,
       CAST(date_diff('day', DATE '2017-01-01', pay.last_transaction_date) AS INTEGER) AS last_transaction_date_ordinal,
       CAST(date_diff('day', DATE '2017-01-01', pay.latest_membership_expire_date) AS INTEGER) AS latest_membership_expire_date_ordinal,
       CAST(date_diff('day', DATE '2017-01-01', use.last_log_date) AS INTEGER) AS last_log_date_ordinal
FROM subscriber_labels l
LEFT JOIN prof ON l.msno = prof.msno
LEFT JOIN pay ON l.msno = pay.msno
LEFT JOIN use ON l.msno = use.msno
