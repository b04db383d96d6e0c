WITH rb AS (SELECT *, CASE WHEN regexp_full_match(review_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(review_date, '(Z|[+-]\d{2}:\d{2})$') THEN review_date
                                         ELSE review_date || 'Z' END AS TIMESTAMPTZ)) END AS review_ts, row_number() OVER (PARTITION BY review_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM review_bronze),
rv0 AS (SELECT * FROM rb WHERE rn = 1 AND review_ts IS NOT NULL AND rating BETWEEN 1 AND 5),
words AS (SELECT review_id, unnest(regexp_extract_all(lower(review_text), '\p{L}+')) AS word FROM rv0),
hits AS (
  SELECT w.review_id, count(*) FILTER (WHERE l.kind = 'positive') AS pos, count(*) FILTER (WHERE l.kind = 'negative') AS neg
  FROM words w JOIN (SELECT DISTINCT lower(term) AS term, kind FROM text_lexicon) l ON w.word = l.term GROUP BY w.review_id),
rv AS (
  SELECT rv0.*, coalesce(h.pos, 0) AS pos, coalesce(h.neg, 0) AS neg,
    CASE WHEN coalesce(h.pos, 0) + coalesce(h.neg, 0) > 0 THEN (h.pos - h.neg) / (h.pos + h.neg) ELSE 0.0 END AS sentiment_score,
    CASE WHEN coalesce(h.pos, 0) > coalesce(h.neg, 0) THEN 'positive' WHEN coalesce(h.pos, 0) < coalesce(h.neg, 0) THEN 'negative'
         ELSE 'neutral' END AS sentiment_label
  FROM rv0 LEFT JOIN hits h USING (review_id))
SELECT sha256(review_id) AS engagement_key, review_id, customer_id,
  CASE WHEN product_id IS NOT NULL THEN 'product' WHEN anime_title IS NOT NULL THEN 'title' ELSE 'none' END AS target_type,
  CASE WHEN product_id IS NOT NULL THEN product_id ELSE regexp_replace(anime_title, '^\s+|\s+$', '', 'g') END AS target_id,
  rating, sentiment_score, sentiment_label, coalesce(helpful_votes, 0) AS helpful_votes, verified_purchase,
  CAST(strftime(review_ts, '%Y%m%d') AS INTEGER) AS date_key, review_ts
FROM rv
