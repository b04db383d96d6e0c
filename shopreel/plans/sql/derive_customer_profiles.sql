WITH ids AS (SELECT DISTINCT customer_id FROM pos_bronze WHERE customer_id IS NOT NULL AND customer_id <> ''),
prof AS (
  SELECT customer_id, segment FROM (
    SELECT customer_id, segment, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) AS rn
    FROM customer_snapshots) WHERE rn = 1)
SELECT i.customer_id, 'Customer_' || i.customer_id AS name, i.customer_id || '@shop.example' AS email, p.segment,
  CASE WHEN p.segment = 'VIP' THEN 'Platinum' WHEN p.segment = 'Premium' THEN 'Gold' ELSE 'Silver' END AS loyalty_tier
FROM ids i LEFT JOIN prof p USING (customer_id)
