-- key: match_id
WITH RECURSIVE /*include:kept_events*/,
/*include:decoded*/,
new_home AS (
  SELECT k.match_id, arg_min(k.team, k.seq) AS team
  FROM kept k LEFT JOIN decoded d ON k.match_id = d.match_id
  WHERE coalesce(k.team, '') <> '' GROUP BY k.match_id
),
teams AS (
  SELECT m.match_id,
         CASE WHEN coalesce(d.home_team, '') <> '' THEN d.home_team ELSE coalesce(h.team, '') END AS home_team,
         d.away_team AS saved_away
  FROM (SELECT match_id FROM kept UNION SELECT match_id FROM decoded) m
  LEFT JOIN decoded d ON m.match_id = d.match_id LEFT JOIN new_home h ON m.match_id = h.match_id
),
teams2 AS (
  SELECT t.match_id, t.home_team,
         CASE WHEN coalesce(t.saved_away, '') <> '' THEN t.saved_away
              ELSE coalesce((SELECT arg_min(k.team, k.seq) FROM kept k
                             WHERE k.match_id = t.match_id AND coalesce(k.team, '') <> ''
                               AND t.home_team <> '' AND k.team <> t.home_team), '') END AS away_team
  FROM teams t
),
sided AS (
  SELECT k.*, coalesce(k.team, '') <> '' AND coalesce(k.team = t.home_team, FALSE) AS is_home
  FROM kept k JOIN teams2 t ON k.match_id = t.match_id
),
new_counts AS (
  SELECT match_id, arg_max(minute, seq) AS minute,
         strftime(arg_max(ingest_ts, seq) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS updated_at,
  CAST(count_if(is_home AND event_type = 'goal') AS BIGINT) AS home_goals,
  CAST(count_if(NOT is_home AND event_type = 'goal') AS BIGINT) AS away_goals,
  CAST(count_if(is_home AND event_type = 'shot') AS BIGINT) AS home_shots,
  CAST(count_if(NOT is_home AND event_type = 'shot') AS BIGINT) AS away_shots,
  CAST(count_if(is_home AND event_type = 'shot' AND coalesce(detail, '') = 'on_target') AS BIGINT) AS home_shots_on_target,
  CAST(count_if(NOT is_home AND event_type = 'shot' AND coalesce(detail, '') = 'on_target') AS BIGINT) AS away_shots_on_target,
  CAST(count_if(is_home AND event_type = 'foul') AS BIGINT) AS home_fouls,
  CAST(count_if(NOT is_home AND event_type = 'foul') AS BIGINT) AS away_fouls,
  CAST(count_if(is_home AND event_type = 'corner') AS BIGINT) AS home_corners,
  CAST(count_if(NOT is_home AND event_type = 'corner') AS BIGINT) AS away_corners,
  CAST(count_if(is_home AND event_type = 'card' AND coalesce(detail, '') = 'yellow') AS BIGINT) AS home_yellow_cards,
  CAST(count_if(NOT is_home AND event_type = 'card' AND coalesce(detail, '') = 'yellow') AS BIGINT) AS away_yellow_cards,
  CAST(count_if(is_home AND event_type = 'card' AND coalesce(detail, '') = 'red') AS BIGINT) AS home_red_cards,
  CAST(count_if(NOT is_home AND event_type = 'card' AND coalesce(detail, '') = 'red') AS BIGINT) AS away_red_cards
  FROM sided GROUP BY match_id
)
SELECT t.match_id, coalesce(n.minute, d.minute) AS minute, t.home_team, t.away_team,
  coalesce(d.home_goals, 0) + coalesce(n.home_goals, 0) AS home_goals,
  coalesce(d.away_goals, 0) + coalesce(n.away_goals, 0) AS away_goals,
  coalesce(d.home_shots, 0) + coalesce(n.home_shots, 0) AS home_shots,
  coalesce(d.away_shots, 0) + coalesce(n.away_shots, 0) AS away_shots,
  coalesce(d.home_shots_on_target, 0) + coalesce(n.home_shots_on_target, 0) AS home_shots_on_target,
  coalesce(d.away_shots_on_target, 0) + coalesce(n.away_shots_on_target, 0) AS away_shots_on_target,
  coalesce(d.home_fouls, 0) + coalesce(n.home_fouls, 0) AS home_fouls,
  coalesce(d.away_fouls, 0) + coalesce(n.away_fouls, 0) AS away_fouls,
  coalesce(d.home_corners, 0) + coalesce(n.home_corners, 0) AS home_corners,
  coalesce(d.away_corners, 0) + coalesce(n.away_corners, 0) AS away_corners,
  coalesce(d.home_yellow_cards, 0) + coalesce(n.home_yellow_cards, 0) AS home_yellow_cards,
  coalesce(d.away_yellow_cards, 0) + coalesce(n.away_yellow_cards, 0) AS away_yellow_cards,
  coalesce(d.home_red_cards, 0) + coalesce(n.home_red_cards, 0) AS home_red_cards,
  coalesce(d.away_red_cards, 0) + coalesce(n.away_red_cards, 0) AS away_red_cards,
       coalesce(n.updated_at, d.updated_at) AS updated_at
FROM teams2 t LEFT JOIN decoded d ON t.match_id = d.match_id LEFT JOIN new_counts n ON t.match_id = n.match_id
