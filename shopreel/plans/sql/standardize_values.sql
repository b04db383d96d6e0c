WITH m(spelling, canonical) AS (VALUES ('credit_card', 'credit_card'), ('credit card', 'credit_card'), ('cash', 'cash'),
                                       ('mobile_pay', 'mobile_pay'), ('mobile pay', 'mobile_pay'))
SELECT b.booking_id, b."offset", b.payment_method AS payment_method_raw,
  CASE WHEN b.payment_method IS NULL THEN NULL ELSE coalesce(m.canonical, b.payment_method) END AS payment_method
FROM booking_bronze b LEFT JOIN m ON lower(regexp_replace(b.payment_method, '^\s+|\s+$', '', 'g')) = m.spelling
