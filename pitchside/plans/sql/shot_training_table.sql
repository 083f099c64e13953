-- key: match_id, seq
-- atol: 0.0000001
WITH RECURSIVE /*include:kept_events*/,
ordered AS (
  SELECT *, lead(event_type) OVER o AS next_type, lead(team) OVER o AS next_team, lead(player) OVER o AS next_player,
         lead(minute) OVER o AS next_minute, lag(event_type) OVER o AS prev_type, lag(team) OVER o AS prev_team,
         lag(player) OVER o AS prev_player, lag(minute) OVER o AS prev_minute
  FROM kept WINDOW o AS (PARTITION BY match_id ORDER BY seq)
),
labelled AS (
  SELECT *, CASE WHEN event_type = 'goal' THEN 1
                 WHEN coalesce(next_type = 'goal' AND coalesce(next_team, '') = coalesce(team, '') AND coalesce(next_player, '') = coalesce(player, '') AND next_minute IS NOT DISTINCT FROM minute, FALSE) THEN 1
                 ELSE 0 END AS is_goal
  FROM ordered
  WHERE event_type = 'shot'
     OR (event_type = 'goal' AND NOT coalesce(prev_type = 'shot' AND coalesce(prev_team, '') = coalesce(team, '') AND coalesce(prev_player, '') = coalesce(player, '') AND prev_minute IS NOT DISTINCT FROM minute, FALSE))
),
shot_in AS (
  SELECT match_id, seq, is_goal, coalesce(x, 80.0) AS fx, coalesce(y, 50.0) AS fy,
         CASE WHEN contains(coalesce(detail, ''), 'header') THEN 'header'
              WHEN contains(coalesce(detail, ''), 'freekick') THEN 'freekick'
              WHEN contains(coalesce(detail, ''), 'penalty') THEN 'penalty' ELSE 'foot' END AS shot_type
  FROM labelled
),
geo AS (SELECT *, sqrt(pow(100 - fx, 2) + pow(50 - fy, 2)) AS d FROM shot_in)
SELECT match_id, seq, round(fx, 2) AS x, round(fy, 2) AS y, round(d, 2) AS distance,
       round(degrees(atan2(7, 1.05 * d)), 2) AS angle,
       CASE WHEN shot_type = 'foot' THEN 1 ELSE 0 END AS shot_type_foot,
       CASE WHEN shot_type = 'header' THEN 1 ELSE 0 END AS shot_type_header,
       CASE WHEN shot_type = 'freekick' THEN 1 ELSE 0 END AS shot_type_freekick,
       CASE WHEN shot_type = 'penalty' THEN 1 ELSE 0 END AS shot_type_penalty,
       2 AS defenders, CASE WHEN shot_type = 'foot' THEN 1 ELSE 0 END AS is_strong_foot, is_goal
FROM geo
