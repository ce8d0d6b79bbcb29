WITH worded AS (
  SELECT barcode, list_sort(list_distinct(list_transform(regexp_extract_all(description, '[\p{L}\p{Nd}]+'), lambda w: lower(w)))) AS words
  FROM rewards_items_receipt WHERE barcode IS NOT NULL),
usual AS (
  SELECT barcode, words FROM worded WHERE len(words) > 0 GROUP BY barcode, words
  QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY count(*) DESC, array_to_string(words, ' ')) = 1),
pairs AS (
  SELECT u.barcode, k.barcode AS known_barcode,
         len(list_intersect(u.words, k.words)) / len(list_distinct(list_concat(u.words, k.words)))::DOUBLE AS similarity
  FROM usual u, usual k
  WHERE u.barcode NOT IN (SELECT barcode FROM brand WHERE barcode IS NOT NULL) AND k.barcode IN (SELECT barcode FROM brand))
SELECT barcode, known_barcode, similarity, (SELECT count(*) FROM rewards_items_receipt i WHERE i.barcode = pairs.barcode) AS lines
FROM pairs WHERE similarity >= 0.5 QUALIFY similarity = max(similarity) OVER (PARTITION BY barcode)
