SELECT customer_id, CASE WHEN name IS NOT NULL THEN 'REDACTED' END AS name,
  CASE WHEN email IS NOT NULL THEN sha256(lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))) END AS email_hash,
  CASE WHEN phone IS NULL THEN NULL
       WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) <= 2 THEN regexp_replace(phone, '[^0-9]', '', 'g')
       ELSE repeat('x', length(regexp_replace(phone, '[^0-9]', '', 'g')) - 2) || right(regexp_replace(phone, '[^0-9]', '', 'g'), 2) END AS phone_masked,
  signup_date, segment, loyalty_tier, timezone('UTC', extracted_at) AS extracted_at
FROM customer_snapshots
