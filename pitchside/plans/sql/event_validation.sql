-- key: seq
WITH RECURSIVE /*include:kept_events*/
SELECT seq, match_id, event_id,
       CASE WHEN match_id = '' THEN 'missing_match_id'
            WHEN event_type = '' THEN 'missing_event_type'
            WHEN coalesce(event_id, '') <> ''
                 AND (strlen(event_id) > 128 OR regexp_matches(event_id, '[ \t\r\n:{}]')) THEN 'invalid_event_id'
       END AS reject_reason
FROM arrivals
