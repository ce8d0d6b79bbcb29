-- Row, duplicate-row, duplicate-key and per-column NULL counts of the four star tables.
SELECT 'rewards_receipts' AS table_name, 'row_count' AS check, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS BIGINT) AS value FROM rewards_receipts
UNION ALL
SELECT 'rewards_receipts', 'duplicate_rows', NULL, CAST((SELECT count(*) FROM rewards_receipts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rewards_receipts)) AS BIGINT)
UNION ALL
SELECT 'rewards_receipts', 'duplicate_keys', NULL, CAST(count(*) AS BIGINT) FROM (SELECT receipt_id FROM rewards_receipts GROUP BY receipt_id HAVING count(*) > 1)
UNION ALL
SELECT 'rewards_receipts', 'missing', 'receipt_id', CAST(count(*) FILTER (WHERE receipt_id IS NULL) AS BIGINT) FROM rewards_receipts
UNION ALL
SELECT 'rewards_receipts', 'missing', 'user_id', CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) FROM rewards_receipts
UNION ALL
SELECT 'rewards_receipts', 'missing', 'dateScanned', CAST(count(*) FILTER (WHERE dateScanned IS NULL) AS BIGINT) FROM rewards_receipts
UNION ALL
SELECT 'rewards_receipts', 'missing', 'purchaseDate', CAST(count(*) FILTER (WHERE purchaseDate IS NULL) AS BIGINT) FROM rewards_receipts
UNION ALL
SELECT 'rewards_receipts', 'missing', 'rewardsReceiptStatus', CAST(count(*) FILTER (WHERE rewardsReceiptStatus IS NULL) AS BIGINT) FROM rewards_receipts
UNION ALL
SELECT 'rewards_receipts', 'missing', 'pointsEarned', CAST(count(*) FILTER (WHERE pointsEarned IS NULL) AS BIGINT) FROM rewards_receipts
UNION ALL
SELECT 'rewards_items_receipt' AS table_name, 'row_count' AS check, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS BIGINT) AS value FROM rewards_items_receipt
UNION ALL
SELECT 'rewards_items_receipt', 'duplicate_rows', NULL, CAST((SELECT count(*) FROM rewards_items_receipt) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rewards_items_receipt)) AS BIGINT)
UNION ALL
SELECT 'rewards_items_receipt', 'duplicate_keys', NULL, CAST(count(*) AS BIGINT) FROM (SELECT receipt_id FROM rewards_items_receipt GROUP BY receipt_id HAVING count(*) > 1)
UNION ALL
SELECT 'rewards_items_receipt', 'missing', 'receipt_id', CAST(count(*) FILTER (WHERE receipt_id IS NULL) AS BIGINT) FROM rewards_items_receipt
UNION ALL
SELECT 'rewards_items_receipt', 'missing', 'barcode', CAST(count(*) FILTER (WHERE barcode IS NULL) AS BIGINT) FROM rewards_items_receipt
UNION ALL
SELECT 'rewards_items_receipt', 'missing', 'transaction_amount', CAST(count(*) FILTER (WHERE transaction_amount IS NULL) AS BIGINT) FROM rewards_items_receipt
UNION ALL
SELECT 'rewards_items_receipt', 'missing', 'quantity_purchased', CAST(count(*) FILTER (WHERE quantity_purchased IS NULL) AS BIGINT) FROM rewards_items_receipt
UNION ALL
SELECT 'rewards_items_receipt', 'missing', 'description', CAST(count(*) FILTER (WHERE description IS NULL) AS BIGINT) FROM rewards_items_receipt
UNION ALL
SELECT 'brand' AS table_name, 'row_count' AS check, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS BIGINT) AS value FROM brand
UNION ALL
SELECT 'brand', 'duplicate_rows', NULL, CAST((SELECT count(*) FROM brand) - (SELECT count(*) FROM (SELECT DISTINCT * FROM brand)) AS BIGINT)
UNION ALL
SELECT 'brand', 'duplicate_keys', NULL, CAST(count(*) AS BIGINT) FROM (SELECT barcode FROM brand GROUP BY barcode HAVING count(*) > 1)
UNION ALL
SELECT 'brand', 'missing', 'barcode', CAST(count(*) FILTER (WHERE barcode IS NULL) AS BIGINT) FROM brand
UNION ALL
SELECT 'brand', 'missing', 'name', CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) FROM brand
UNION ALL
SELECT 'brand', 'missing', 'brand_code', CAST(count(*) FILTER (WHERE brand_code IS NULL) AS BIGINT) FROM brand
UNION ALL
SELECT 'brand', 'missing', 'category', CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) FROM brand
UNION ALL
SELECT 'brand', 'missing', 'top_brand', CAST(count(*) FILTER (WHERE top_brand IS NULL) AS BIGINT) FROM brand
UNION ALL
SELECT 'reward_users' AS table_name, 'row_count' AS check, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS BIGINT) AS value FROM reward_users
UNION ALL
SELECT 'reward_users', 'duplicate_rows', NULL, CAST((SELECT count(*) FROM reward_users) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reward_users)) AS BIGINT)
UNION ALL
SELECT 'reward_users', 'duplicate_keys', NULL, CAST(count(*) AS BIGINT) FROM (SELECT user_id FROM reward_users GROUP BY user_id HAVING count(*) > 1)
UNION ALL
SELECT 'reward_users', 'missing', 'user_id', CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) FROM reward_users
UNION ALL
SELECT 'reward_users', 'missing', 'creation_date', CAST(count(*) FILTER (WHERE creation_date IS NULL) AS BIGINT) FROM reward_users
UNION ALL
SELECT 'reward_users', 'missing', 'last_login', CAST(count(*) FILTER (WHERE last_login IS NULL) AS BIGINT) FROM reward_users
UNION ALL
SELECT 'reward_users', 'missing', 'role', CAST(count(*) FILTER (WHERE role IS NULL) AS BIGINT) FROM reward_users
UNION ALL
SELECT 'reward_users', 'missing', 'sign_up_source', CAST(count(*) FILTER (WHERE sign_up_source IS NULL) AS BIGINT) FROM reward_users
UNION ALL
SELECT 'reward_users', 'missing', 'state', CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) FROM reward_users
