SELECT transaction_id, "offset", quantity * unit_price AS total_amount,
  CASE WHEN quantity * unit_price IS NULL THEN NULL WHEN quantity * unit_price < 10 THEN 'Low'
       WHEN quantity * unit_price < 50 THEN 'Medium' WHEN quantity * unit_price < 100 THEN 'High'
       ELSE 'Premium' END AS amount_category
FROM pos_bronze
