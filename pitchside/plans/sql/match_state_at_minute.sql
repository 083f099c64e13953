-- key: match_id
WITH RECURSIVE /*include:kept_events*/,
base AS (SELECT * FROM kept),
/*include:sided*/
SELECT match_id, CAST(45 AS BIGINT) AS minute, any_value(final_home) AS home_team, any_value(final_away) AS away_team,
       CAST(count_if(minute <= 45 AND is_home AND event_type = 'goal') AS BIGINT) AS home_goals,
       CAST(count_if(minute <= 45 AND NOT is_home AND event_type = 'goal') AS BIGINT) AS away_goals,
       CAST(count_if(minute <= 45 AND is_home AND event_type = 'shot') AS BIGINT) AS home_shots,
       CAST(count_if(minute <= 45 AND NOT is_home AND event_type = 'shot') AS BIGINT) AS away_shots,
       CAST(count_if(minute <= 45 AND is_home AND event_type = 'shot' AND detail = 'on_target') AS BIGINT) AS home_shots_on_target,
       CAST(count_if(minute <= 45 AND NOT is_home AND event_type = 'shot' AND detail = 'on_target') AS BIGINT) AS away_shots_on_target,
       CAST(count_if(minute <= 45 AND is_home AND event_type = 'foul') AS BIGINT) AS home_fouls,
       CAST(count_if(minute <= 45 AND NOT is_home AND event_type = 'foul') AS BIGINT) AS away_fouls,
       CAST(count_if(minute <= 45 AND is_home AND event_type = 'corner') AS BIGINT) AS home_corners,
       CAST(count_if(minute <= 45 AND NOT is_home AND event_type = 'corner') AS BIGINT) AS away_corners,
       CAST(count_if(minute <= 45 AND is_home AND event_type = 'card' AND detail = 'yellow') AS BIGINT) AS home_yellow_cards,
       CAST(count_if(minute <= 45 AND NOT is_home AND event_type = 'card' AND detail = 'yellow') AS BIGINT) AS away_yellow_cards,
       CAST(count_if(minute <= 45 AND is_home AND event_type = 'card' AND detail = 'red') AS BIGINT) AS home_red_cards,
       CAST(count_if(minute <= 45 AND NOT is_home AND event_type = 'card' AND detail = 'red') AS BIGINT) AS away_red_cards
FROM sided GROUP BY match_id
