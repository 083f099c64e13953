-- key: event_id
WITH RECURSIVE /*include:kept_events*/,
copies AS (
  SELECT a.event_id, a.match_id, a.ingest_ts, k.seq IS NOT NULL AS was_kept
  FROM arrivals a LEFT JOIN kept k ON a.seq = k.seq
  WHERE coalesce(a.event_id, '') <> ''
)
SELECT event_id, CAST(count(*) AS BIGINT) AS n_copies, CAST(count(DISTINCT match_id) AS BIGINT) AS n_matches,
       min(ingest_ts) AS first_ts, max(ingest_ts) AS last_ts, CAST(count_if(NOT was_kept) AS BIGINT) AS n_dropped
FROM copies GROUP BY event_id HAVING count(*) >= 2
