SELECT customer_id, timezone('UTC', extracted_at) AS extracted_at, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS phone_digits
FROM customer_snapshots
