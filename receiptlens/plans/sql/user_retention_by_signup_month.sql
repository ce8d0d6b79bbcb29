-- Users of each signup month (earliest creation per user) who scanned a receipt in each of the
-- calendar months 0 to 6 after it, beside the cohort size and the share.
WITH ranked AS (
  SELECT user_id, creation_date,
         row_number() OVER (PARTITION BY user_id ORDER BY creation_date ASC NULLS LAST) AS rn
  FROM reward_users
  WHERE user_id IS NOT NULL
), users AS (
  SELECT user_id, date_trunc('month', creation_date) AS signup_month
  FROM ranked WHERE rn = 1 AND creation_date IS NOT NULL
), cohorts AS (
  SELECT signup_month, count(*) AS cohort_users FROM users GROUP BY signup_month
), active AS (
  SELECT DISTINCT user_id, date_trunc('month', dateScanned) AS scan_month
  FROM rewards_receipts
  WHERE user_id IS NOT NULL AND dateScanned IS NOT NULL
), offsets AS (
  SELECT u.signup_month,
         (year(a.scan_month) * 12 + month(a.scan_month)) - (year(u.signup_month) * 12 + month(u.signup_month)) AS months_after
  FROM users u JOIN active a ON a.user_id = u.user_id
)
SELECT o.signup_month, o.months_after, count(*) AS active_users, c.cohort_users,
       count(*) / c.cohort_users AS retention
FROM offsets o JOIN cohorts c ON c.signup_month = o.signup_month
WHERE o.months_after BETWEEN 0 AND 6
GROUP BY o.signup_month, o.months_after, c.cohort_users
