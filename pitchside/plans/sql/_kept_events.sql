-- Counted events: one row per distinct seq, then the six-hour redelivery rule
-- walked in arrival order per event ID (ID-less rows are always kept).
arrivals AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY match_id) AS copy_no FROM match_events
  ) WHERE copy_no = 1
),
keyed AS (
  SELECT *,
         CASE WHEN event_id IS NULL OR event_id = '' THEN '#' || CAST(seq AS VARCHAR)
              ELSE '=' || event_id END AS dkey,
         row_number() OVER (PARTITION BY CASE WHEN event_id IS NULL OR event_id = ''
                                              THEN '#' || CAST(seq AS VARCHAR) ELSE '=' || event_id END
                            ORDER BY ingest_ts, seq, match_id) AS arrival_no
  FROM arrivals
),
walk AS (
  SELECT dkey, arrival_no, ingest_ts AS last_kept, TRUE AS kept FROM keyed WHERE arrival_no = 1
  UNION ALL
  SELECT n.dkey, n.arrival_no,
         CASE WHEN n.ingest_ts >= w.last_kept + INTERVAL 6 HOUR THEN n.ingest_ts ELSE w.last_kept END,
         n.ingest_ts >= w.last_kept + INTERVAL 6 HOUR
  FROM walk w JOIN keyed n ON n.dkey = w.dkey AND n.arrival_no = w.arrival_no + 1
),
kept AS (
  SELECT k.* EXCLUDE (copy_no, dkey, arrival_no)
  FROM keyed k JOIN walk w ON k.dkey = w.dkey AND k.arrival_no = w.arrival_no
  WHERE w.kept
)
