-- Receipts per scan month with a NULL user or a user missing from the users table.
SELECT date_trunc('month', dateScanned) AS month_start, CAST(count(*) AS BIGINT) AS receipts,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_user,
       CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM reward_users)) AS BIGINT) AS unknown_user
FROM rewards_receipts GROUP BY 1
