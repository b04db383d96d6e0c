WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id
    ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM review_bronze) WHERE rn = 1),
n AS (SELECT review_id, customer_id, review_text, trim(regexp_replace(lower(review_text), '\s+', ' ', 'g')) AS norm FROM latest),
e AS (SELECT *, customer_id IS NOT NULL AND norm IS NOT NULL AND norm <> '' AS eligible FROM n),
c AS (SELECT *, CASE WHEN eligible THEN count(*) OVER (PARTITION BY customer_id, norm) ELSE 1 END AS copies FROM e),
f AS (SELECT review_id, customer_id, eligible AND copies >= 3 AS repeated,
        coalesce(regexp_matches(lower(review_text), 'https?://|www\.'), false) AS has_link, CAST(copies AS BIGINT) AS copies FROM c)
SELECT * FROM f WHERE repeated OR has_link
