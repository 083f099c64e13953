-- key: match_id
WITH RECURSIVE /*include:kept_events*/
SELECT match_id, minute, event_id AS last_event_id, event_type AS last_event_type, team AS last_team,
       player AS last_player, strftime(ingest_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY seq DESC) AS rn FROM kept) WHERE rn = 1
