-- key: seq
WITH RECURSIVE /*include:kept_events*/,
filled AS (
  SELECT seq, CASE WHEN timestamp = '' THEN strftime(ingest_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ')
                   ELSE timestamp END AS timestamp
  FROM arrivals
)
SELECT seq, timestamp,
       CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})')
            THEN try_cast(timestamp AS TIMESTAMPTZ) END AS event_ts
FROM filled
