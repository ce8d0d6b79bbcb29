-- Claims of purchases (same time, same set of barcodes and amounts) that were claimed more than once.
WITH claims AS (
  SELECT DISTINCT receipt_id, user_id, purchaseDate FROM rewards_receipts
  WHERE receipt_id IS NOT NULL AND user_id IS NOT NULL AND purchaseDate IS NOT NULL
), baskets AS (
  SELECT receipt_id, list_sort(list(DISTINCT {'b': barcode, 'a': transaction_amount})) AS basket
  FROM rewards_items_receipt GROUP BY receipt_id
), purchases AS (
  SELECT purchaseDate, basket, min(receipt_id) AS purchase_id, count(*) AS claims, count(DISTINCT user_id) AS users
  FROM claims JOIN baskets USING (receipt_id) GROUP BY purchaseDate, basket HAVING count(*) > 1
)
SELECT c.receipt_id, c.user_id, c.purchaseDate, p.purchase_id, p.claims, p.users
FROM claims c JOIN baskets b USING (receipt_id)
JOIN purchases p ON p.purchaseDate = c.purchaseDate AND p.basket = b.basket
