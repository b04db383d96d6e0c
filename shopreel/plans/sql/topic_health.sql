WITH t(topic, tbl) AS (VALUES ('pos-transactions', 'pos'), ('cinema-sales', 'booking'), ('inventory-updates', 'delivery'),
                                   ('customer-reviews', 'review')),
newest AS (SELECT topic, "partition", max("offset") AS newest, count(*) AS n FROM topic_messages GROUP BY ALL),
ing AS (
  SELECT 'pos-transactions' AS topic, "partition", max("offset") AS ingested FROM pos_bronze GROUP BY ALL
  UNION ALL SELECT 'cinema-sales', "partition", max("offset") FROM booking_bronze GROUP BY ALL
  UNION ALL SELECT 'inventory-updates', "partition", max("offset") FROM delivery_bronze GROUP BY ALL
  UNION ALL SELECT 'customer-reviews', "partition", max("offset") FROM review_bronze GROUP BY ALL),
per AS (
  SELECT n.topic, sum(greatest(n.newest - coalesce(i.ingested, -1), 0)) AS lag, sum(n.n) AS messages
  FROM newest n LEFT JOIN ing i ON n.topic = i.topic AND n."partition" = i."partition" GROUP BY n.topic)
SELECT t.topic, CAST(coalesce(per.messages, 0) AS BIGINT) AS messages, CAST(coalesce(per.lag, 0) AS BIGINT) AS lag,
  CASE WHEN coalesce(per.messages, 0) > 0 AND coalesce(per.lag, 0) < 100 THEN 'healthy' ELSE 'warning' END AS status
FROM t LEFT JOIN per USING (topic)
