WITH r AS (SELECT *, timezone('UTC', extracted_at) AS ts, CAST(timezone('UTC', extracted_at) AS DATE) AS d FROM customer_snapshots),
lat AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, d ORDER BY ts DESC) AS rn FROM r) WHERE rn = 1),
firstday AS (SELECT min(d) AS fd FROM r),
ch AS (
  SELECT *, row_number() OVER w AS pos,
    CASE WHEN row_number() OVER w = 1 THEN 1
         WHEN segment IS DISTINCT FROM lag(segment) OVER w OR loyalty_tier IS DISTINCT FROM lag(loyalty_tier) OVER w THEN 1
         ELSE 0 END AS nv
  FROM lat WINDOW w AS (PARTITION BY customer_id ORDER BY ts)),
v AS (SELECT *, sum(nv) OVER (PARTITION BY customer_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS ver FROM ch),
vs AS (
  SELECT customer_id, ver, min(ts) AS start_ts, max(CASE WHEN pos = 1 THEN d END) AS first_seen FROM v GROUP BY ALL),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, ver ORDER BY ts DESC) AS k FROM v) WHERE k = 1),
x AS (
  SELECT vs.customer_id, vs.ver,
    CASE WHEN vs.first_seen = (SELECT fd FROM firstday) THEN TIMESTAMP '1900-01-01 00:00:00' ELSE vs.start_ts END AS effective_start,
    lead(vs.start_ts) OVER (PARTITION BY vs.customer_id ORDER BY vs.ver) AS effective_end,
    last.name, last.email, last.signup_date, last.segment, last.loyalty_tier, last.preferred_genres
  FROM vs JOIN last USING (customer_id, ver))
SELECT sha256(customer_id || '|' || strftime(effective_start, '%Y-%m-%d %H:%M:%S')) AS customer_key, customer_id, name, email,
  signup_date, segment, loyalty_tier, preferred_genres, effective_start, effective_end, effective_end IS NULL AS is_current
FROM x
