WITH g AS (SELECT transaction_id, count(*) AS c FROM pos_bronze GROUP BY transaction_id)
SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS total_records, count(*) AS unique_records,
  CAST(coalesce(sum(c), 0) - count(*) AS BIGINT) AS duplicate_records,
  CASE WHEN coalesce(sum(c), 0) > 0
    THEN CAST(round(CAST((sum(c) - count(*)) * 100.0 / sum(c) AS DECIMAL(38, 10)), 2) AS DOUBLE) ELSE 0.0 END
    AS duplicate_percentage
FROM g
