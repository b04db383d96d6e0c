SELECT product_id, CASE WHEN contains(product_id, 'MANGA') THEN 'manga' ELSE 'merchandise' END AS id_category
FROM product_catalog
