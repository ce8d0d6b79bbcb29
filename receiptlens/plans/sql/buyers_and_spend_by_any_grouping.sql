WITH sold AS (
  SELECT CAST(date_trunc('month', dateScanned) AS DATE) AS month, state, category, sign_up_source, user_id, transaction_amount
  FROM reward_users JOIN rewards_receipts USING (user_id) JOIN rewards_items_receipt USING (receipt_id) JOIN brand USING (barcode)
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(state) = 0 THEN 'state' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(sign_up_source) = 0 THEN 'sign_up_source' END) AS grouped_by,
       month, state, category, sign_up_source,
       count(DISTINCT user_id) AS buyers, count(*) AS lines, CAST(sum(transaction_amount) AS DECIMAL(28, 2)) AS spend
FROM sold GROUP BY CUBE (month, state, category, sign_up_source)
