-- key: window_hours
WITH RECURSIVE arrivals AS (
  SELECT event_id, any_value(match_id) AS match_id, min(ingest_ts) AS ts, seq,
         row_number() OVER (PARTITION BY event_id ORDER BY min(ingest_ts), seq) AS k
  FROM match_events WHERE event_id <> '' GROUP BY event_id, seq
),
walk AS (
  SELECT h AS window_hours, event_id, k, ts AS last_ts, match_id AS last_match, TRUE AS kept, FALSE AS other
  FROM arrivals, (VALUES (1), (6), (24)) AS hours(h) WHERE k = 1
  UNION ALL
  SELECT window_hours, a.event_id, a.k,
         CASE WHEN ts >= last_ts + to_hours(window_hours) THEN ts ELSE last_ts END,
         CASE WHEN ts >= last_ts + to_hours(window_hours) THEN match_id ELSE last_match END,
         ts >= last_ts + to_hours(window_hours), match_id IS DISTINCT FROM last_match
  FROM walk w JOIN arrivals a ON a.event_id = w.event_id AND a.k = w.k + 1
)
SELECT CAST(window_hours AS INTEGER) AS window_hours, CAST(count_if(kept AND k > 1) AS BIGINT) AS n_kept,
       CAST(count_if(NOT kept) AS BIGINT) AS n_dropped, CAST(count_if(NOT kept AND other) AS BIGINT) AS n_other_match
FROM walk GROUP BY window_hours
