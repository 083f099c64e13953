-- key: match_id, seq
WITH RECURSIVE /*include:kept_events*/,
/*include:shots*/
SELECT match_id, seq, event_type, fx AS x, fy AS y, distance, angle, shot_type,
       CASE WHEN shot_type = 'foot' THEN 1 ELSE 0 END AS shot_type_foot,
       CASE WHEN shot_type = 'header' THEN 1 ELSE 0 END AS shot_type_header,
       CASE WHEN shot_type = 'freekick' THEN 1 ELSE 0 END AS shot_type_freekick,
       CASE WHEN shot_type = 'penalty' THEN 1 ELSE 0 END AS shot_type_penalty,
       2 AS defenders, CASE WHEN shot_type = 'foot' THEN 1 ELSE 0 END AS is_strong_foot
FROM shots
