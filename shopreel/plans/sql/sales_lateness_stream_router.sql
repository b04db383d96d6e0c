SELECT transaction_id, "partition", "offset", CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS sale_ts,
  timezone('UTC', ingestion_timestamp) AS ingestion_timestamp,
  CAST(trunc((epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END)) / 1000000) AS BIGINT) AS delay_seconds,
  CASE WHEN (CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END) IS NULL OR epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END) > 48 * 3600000000 THEN 'quarantine'
       WHEN epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END) > 2 * 3600000000 THEN 'late' ELSE 'normal' END AS route
FROM pos_bronze
