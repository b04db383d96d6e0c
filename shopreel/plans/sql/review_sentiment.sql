WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id
    ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM review_bronze) WHERE rn = 1),
w AS (SELECT review_id, unnest(regexp_extract_all(lower(review_text), '\p{L}+')) AS word FROM latest),
hits AS (
  SELECT w.review_id, count(*) FILTER (WHERE l.kind = 'positive') AS pos, count(*) FILTER (WHERE l.kind = 'negative') AS neg
  FROM w JOIN (SELECT DISTINCT lower(term) AS term, kind FROM text_lexicon) l ON w.word = l.term GROUP BY w.review_id),
s AS (
  SELECT latest.review_id, CAST(coalesce(pos, 0) AS INTEGER) AS positive_hits, CAST(coalesce(neg, 0) AS INTEGER) AS negative_hits
  FROM latest LEFT JOIN hits USING (review_id))
SELECT review_id, positive_hits, negative_hits,
  CASE WHEN positive_hits + negative_hits > 0 THEN (positive_hits - negative_hits) / (positive_hits + negative_hits) ELSE 0.0 END AS score,
  CASE WHEN positive_hits > negative_hits THEN 'positive' WHEN positive_hits < negative_hits THEN 'negative' ELSE 'neutral' END AS label
FROM s
