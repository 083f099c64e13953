-- key: seq
WITH RECURSIVE /*include:kept_events*/
SELECT seq, event_id, match_id, ingest_ts FROM kept
