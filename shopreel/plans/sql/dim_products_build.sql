SELECT product_id, product_name, regexp_replace(category, '^\s+|\s+$', '', 'g') AS category, format, anime_title_id,
  base_price, supplier_id, coalesce(created_date, DATE '2025-07-03') AS created_date FROM product_catalog
