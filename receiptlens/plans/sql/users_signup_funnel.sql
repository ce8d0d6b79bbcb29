-- Users per signup month and sign-up source (earliest creation per user), and how many scanned
-- a receipt within 30 days of creating the account, both ends included.
WITH ranked AS (
  SELECT user_id, creation_date, sign_up_source,
         row_number() OVER (PARTITION BY user_id
                            ORDER BY creation_date ASC NULLS LAST, sign_up_source ASC NULLS FIRST) AS rn
  FROM reward_users
  WHERE user_id IS NOT NULL
), first_rows AS (
  SELECT user_id, creation_date, sign_up_source FROM ranked WHERE rn = 1
), flagged AS (
  SELECT f.*, EXISTS (
           SELECT 1 FROM rewards_receipts rr
           WHERE rr.user_id = f.user_id
             AND rr.dateScanned >= f.creation_date
             AND rr.dateScanned <= f.creation_date + INTERVAL 30 DAY) AS active
  FROM first_rows f
)
SELECT date_trunc('month', creation_date) AS signup_month, sign_up_source,
       count(*) AS users,
       count(*) FILTER (WHERE active) AS activated_users,
       count(*) FILTER (WHERE active) / count(*) AS activation_rate
FROM flagged
GROUP BY 1, 2
