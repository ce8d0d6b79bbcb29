-- Per brand, buyers who bought it in two or more distinct scan months versus in one only.
WITH bought AS (
  SELECT DISTINCT br.name AS BrandName, rr.user_id, date_trunc('month', rr.dateScanned) AS month
  FROM rewards_receipts rr
  JOIN rewards_items_receipt ri ON ri.receipt_id = rr.receipt_id
  JOIN brand br ON br.barcode = ri.barcode
  WHERE rr.user_id IN (SELECT user_id FROM reward_users) AND rr.dateScanned IS NOT NULL
), per_buyer AS (
  SELECT BrandName, user_id, count(*) AS months FROM bought GROUP BY BrandName, user_id
)
SELECT BrandName, count(*) AS buyers,
       count(*) FILTER (WHERE months >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE months = 1) AS one_month_buyers,
       count(*) FILTER (WHERE months >= 2) / count(*) AS repeat_share
FROM per_buyer
GROUP BY BrandName
