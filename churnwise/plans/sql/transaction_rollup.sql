-- Payment history per subscriber.
WITH t AS (
  SELECT msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid, is_auto_renew, is_cancel,
         CASE WHEN transaction_date BETWEEN 10000101 AND 99991231
              THEN CAST(try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d') AS DATE) END AS transaction_date,
         CASE WHEN membership_expire_date BETWEEN 10000101 AND 99991231
              THEN CAST(try_strptime(CAST(membership_expire_date AS VARCHAR), '%Y%m%d') AS DATE) END AS membership_expire_date
  FROM payment_transactions WHERE msno IS NOT NULL
)
SELECT msno,
       CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(count(DISTINCT payment_method_id) AS BIGINT) AS payment_method_nunique,
       avg(payment_plan_days) AS payment_plan_days_mean,
       avg(plan_list_price) AS plan_list_price_mean,
       avg(actual_amount_paid) AS actual_amount_paid_mean,
       avg(is_auto_renew) AS auto_renew_rate,
       avg(is_cancel) AS cancel_rate,
       min(transaction_date) AS first_transaction_date,
       max(transaction_date) AS last_transaction_date,
       max(membership_expire_date) AS latest_membership_expire_date
FROM t GROUP BY msno
