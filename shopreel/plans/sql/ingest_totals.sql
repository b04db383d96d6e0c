WITH m AS (
  SELECT topic, octet_length(value) AS b,
    NOT coalesce(CASE WHEN json_valid(TRY(decode(value))) THEN json_type(TRY(decode(value))) = 'OBJECT' END, false) AS bad
  FROM topic_messages)
SELECT topic, count(*) AS messages, CAST(coalesce(sum(b), 0) AS BIGINT) AS bytes, count(*) FILTER (WHERE bad) AS errors
FROM m GROUP BY ROLLUP (topic)
