-- Over sided: one statistics snapshot per event, counting that match's events up to it.
running AS (
  SELECT match_id, seq, minute, event_type, team, player, detail, x, y, ingest_ts,
         home_then AS home_team, away_then AS away_team,
  CAST(sum(CASE WHEN is_home AND event_type = 'goal' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS home_goals,
  CAST(sum(CASE WHEN NOT is_home AND event_type = 'goal' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS away_goals,
  CAST(sum(CASE WHEN is_home AND event_type = 'shot' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS home_shots,
  CAST(sum(CASE WHEN NOT is_home AND event_type = 'shot' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS away_shots,
  CAST(sum(CASE WHEN is_home AND event_type = 'shot' AND coalesce(detail, '') = 'on_target' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS home_shots_on_target,
  CAST(sum(CASE WHEN NOT is_home AND event_type = 'shot' AND coalesce(detail, '') = 'on_target' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS away_shots_on_target,
  CAST(sum(CASE WHEN is_home AND event_type = 'foul' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS home_fouls,
  CAST(sum(CASE WHEN NOT is_home AND event_type = 'foul' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS away_fouls,
  CAST(sum(CASE WHEN is_home AND event_type = 'corner' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS home_corners,
  CAST(sum(CASE WHEN NOT is_home AND event_type = 'corner' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS away_corners,
  CAST(sum(CASE WHEN is_home AND event_type = 'card' AND coalesce(detail, '') = 'yellow' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS home_yellow_cards,
  CAST(sum(CASE WHEN NOT is_home AND event_type = 'card' AND coalesce(detail, '') = 'yellow' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS away_yellow_cards,
  CAST(sum(CASE WHEN is_home AND event_type = 'card' AND coalesce(detail, '') = 'red' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS home_red_cards,
  CAST(sum(CASE WHEN NOT is_home AND event_type = 'card' AND coalesce(detail, '') = 'red' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS away_red_cards,
         strftime(ingest_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS updated_at
  FROM sided
  WINDOW w AS (PARTITION BY match_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
