-- Over sided: final statistics per match (last event by seq gives minute and time).
final_stats AS (
  SELECT match_id,
         arg_max(minute, seq) AS minute,
         any_value(final_home) AS home_team, any_value(final_away) AS away_team,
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
  CAST(count_if(NOT is_home AND event_type = 'card' AND coalesce(detail, '') = 'red') AS BIGINT) AS away_red_cards,
         strftime(arg_max(ingest_ts, seq) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS updated_at
  FROM sided GROUP BY match_id
)
