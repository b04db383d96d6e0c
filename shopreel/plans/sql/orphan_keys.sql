WITH edges AS (
  SELECT 'pos_bronze.product_id' AS edge, product_id AS v FROM pos_bronze
  UNION ALL SELECT 'delivery_bronze.product_id', product_id FROM delivery_bronze
  UNION ALL SELECT 'review_bronze.product_id', product_id FROM review_bronze
  UNION ALL SELECT 'stock_movements.product_id', product_id FROM stock_movements
  UNION ALL SELECT 'pos_bronze.customer_id', customer_id FROM pos_bronze
  UNION ALL SELECT 'booking_bronze.customer_id', customer_id FROM booking_bronze
  UNION ALL SELECT 'review_bronze.customer_id', customer_id FROM review_bronze
  UNION ALL SELECT 'booking_bronze.theater_id', theater_id FROM booking_bronze
  UNION ALL SELECT 'product_catalog.anime_title_id', anime_title_id FROM product_catalog),
refs AS (
  SELECT 'product' AS kind, product_id AS k FROM product_catalog
  UNION SELECT 'customer', customer_id FROM customer_snapshots
  UNION SELECT 'theater', theater_id FROM theaters
  UNION SELECT 'title', anime_id FROM title_schedule)
SELECT edge, v AS key_value, count(*) AS rows FROM edges e
WHERE v IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM refs r WHERE r.k = e.v AND r.kind = CASE
    WHEN edge LIKE '%.product_id' THEN 'product' WHEN edge LIKE '%.customer_id' THEN 'customer'
    WHEN edge LIKE '%.theater_id' THEN 'theater' ELSE 'title' END)
GROUP BY edge, v
