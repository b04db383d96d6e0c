WITH rb AS (SELECT *, CASE WHEN regexp_full_match(review_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(review_date, '(Z|[+-]\d{2}:\d{2})$') THEN review_date
                                         ELSE review_date || 'Z' END AS TIMESTAMPTZ)) END AS review_ts, row_number() OVER (PARTITION BY review_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM review_bronze),
rv0 AS (SELECT * FROM rb WHERE rn = 1 AND review_ts IS NOT NULL AND rating BETWEEN 1 AND 5),
tw AS (SELECT product_id, unnest(regexp_extract_all(lower(review_text), '\p{L}+')) AS term FROM rv0 WHERE product_id IS NOT NULL),
t AS (SELECT * FROM tw WHERE length(term) >= 3 AND term NOT IN (SELECT lower(term) FROM text_lexicon WHERE kind = 'stopword')),
tc AS (SELECT product_id, term, count(*) AS c FROM t GROUP BY ALL),
tf AS (SELECT *, c / sum(c) OVER (PARTITION BY product_id) AS tf FROM tc),
dfc AS (SELECT term, count(*) AS df FROM tc GROUP BY term),
s AS (SELECT tf.product_id, tf.term, tf.tf * ln((SELECT count(DISTINCT product_id) FROM tc) / dfc.df) AS score FROM tf JOIN dfc USING (term)),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY score DESC, term) AS rank FROM s)
SELECT product_id, CAST(rank AS INTEGER) AS rank, term, score FROM r WHERE rank <= 5
