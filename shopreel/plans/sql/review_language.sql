WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM review_bronze) WHERE rn = 1),
tw AS (SELECT review_id, unnest(regexp_extract_all(lower(review_text), '\p{L}+')) AS word FROM latest),
h AS (SELECT tw.review_id, l.label AS lang, count(*) AS n FROM tw
      JOIN (SELECT DISTINCT lower(term) AS term, label FROM text_lexicon WHERE kind = 'stopword') l ON tw.word = l.term GROUP BY ALL),
best AS (SELECT review_id, max(n) AS top FROM h GROUP BY review_id),
win AS (SELECT h.review_id, min(h.lang) AS lang, count(*) AS k, max(h.n) AS n FROM h JOIN best b ON h.review_id = b.review_id AND h.n = b.top
        GROUP BY h.review_id)
SELECT l.review_id, CASE WHEN l.review_text IS NULL OR w.k IS NULL OR w.k > 1 THEN 'und' ELSE w.lang END AS language,
  CAST(CASE WHEN l.review_text IS NULL OR w.k IS NULL OR w.k > 1 THEN 0 ELSE w.n END AS INTEGER) AS hits
FROM latest l LEFT JOIN win w USING (review_id)
