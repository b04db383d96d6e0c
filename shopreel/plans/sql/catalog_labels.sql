WITH t AS (
  SELECT anime_id, title FROM (SELECT *, row_number() OVER (PARTITION BY anime_id ORDER BY extracted_at DESC) AS rn FROM title_schedule) WHERE rn = 1),
j AS (SELECT c.product_id, t.title, regexp_replace(c.category, '^\s+|\s+$', '', 'g') AS category
      FROM product_catalog c LEFT JOIN t ON c.anime_title_id = t.anime_id)
SELECT product_id,
  CASE WHEN title IS NOT NULL AND category IS NOT NULL THEN upper(substring(title, 1, 3)) || '-' || upper(substring(category, 1, 3)) END AS sku_prefix,
  CASE WHEN title IS NOT NULL AND category IS NOT NULL THEN title || ' ' || category END AS display_name,
  CASE WHEN title IS NOT NULL AND category IS NOT NULL THEN [replace(lower(title), ' ', '-'), lower(category)] END AS tags
FROM j
