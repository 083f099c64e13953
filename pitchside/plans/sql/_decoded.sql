-- Saved snapshots that are JSON objects, decoded; absent fields are 0 or ''.
decoded AS (
  SELECT match_id,
         coalesce(CAST(json_extract(snapshot, '$.minute') AS BIGINT), 0) AS minute,
         coalesce(json_extract_string(snapshot, '$.home_team'), '') AS home_team,
         coalesce(json_extract_string(snapshot, '$.away_team'), '') AS away_team,
  coalesce(CAST(json_extract(snapshot, '$.home_goals') AS BIGINT), 0) AS home_goals,
  coalesce(CAST(json_extract(snapshot, '$.away_goals') AS BIGINT), 0) AS away_goals,
  coalesce(CAST(json_extract(snapshot, '$.home_shots') AS BIGINT), 0) AS home_shots,
  coalesce(CAST(json_extract(snapshot, '$.away_shots') AS BIGINT), 0) AS away_shots,
  coalesce(CAST(json_extract(snapshot, '$.home_shots_on_target') AS BIGINT), 0) AS home_shots_on_target,
  coalesce(CAST(json_extract(snapshot, '$.away_shots_on_target') AS BIGINT), 0) AS away_shots_on_target,
  coalesce(CAST(json_extract(snapshot, '$.home_fouls') AS BIGINT), 0) AS home_fouls,
  coalesce(CAST(json_extract(snapshot, '$.away_fouls') AS BIGINT), 0) AS away_fouls,
  coalesce(CAST(json_extract(snapshot, '$.home_corners') AS BIGINT), 0) AS home_corners,
  coalesce(CAST(json_extract(snapshot, '$.away_corners') AS BIGINT), 0) AS away_corners,
  coalesce(CAST(json_extract(snapshot, '$.home_yellow_cards') AS BIGINT), 0) AS home_yellow_cards,
  coalesce(CAST(json_extract(snapshot, '$.away_yellow_cards') AS BIGINT), 0) AS away_yellow_cards,
  coalesce(CAST(json_extract(snapshot, '$.home_red_cards') AS BIGINT), 0) AS home_red_cards,
  coalesce(CAST(json_extract(snapshot, '$.away_red_cards') AS BIGINT), 0) AS away_red_cards,
         coalesce(json_extract_string(snapshot, '$.updated_at'), '') AS updated_at
  FROM saved_snapshots
  WHERE json_valid(snapshot) AND json_type(snapshot) = 'OBJECT'
)
