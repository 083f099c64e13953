-- key: seq, rule
WITH RECURSIVE /*include:kept_events*/,
base AS (SELECT * FROM kept),
/*include:sided*/,
ordered AS (
  SELECT a.*, lag(event_type) OVER o AS prev_type, lag(detail) OVER o AS prev_detail, lag(team) OVER o AS prev_team,
         lag(player) OVER o AS prev_player, lag(minute) OVER o AS prev_minute,
         row_number() OVER (PARTITION BY a.event_id ORDER BY a.ingest_ts, a.seq) AS id_order
  FROM arrivals a WINDOW o AS (PARTITION BY a.match_id ORDER BY a.seq)
),
teams AS (SELECT match_id, any_value(final_home) AS home_team, any_value(final_away) AS away_team FROM sided GROUP BY match_id),
flags AS (
  SELECT o.seq, o.match_id,
         o.event_type = 'goal' AND NOT coalesce(o.prev_type = 'shot' AND o.prev_detail = 'on_target' AND coalesce(o.prev_team, '') = coalesce(o.team, '')
                                            AND coalesce(o.prev_player, '') = coalesce(o.player, '') AND o.prev_minute IS NOT DISTINCT FROM o.minute, FALSE) AS goal_without_shot,
         o.x IS NULL OR o.y IS NULL OR o.x < 0 OR o.x > 100 OR o.y < 0 OR o.y > 100 AS off_pitch,
         o.event_type NOT IN ('goal', 'shot', 'foul', 'corner', 'card') AS unknown_type,
         (o.event_type = 'shot' AND coalesce(o.detail, '') NOT IN ('on_target', 'off_target'))
           OR (o.event_type = 'card' AND coalesce(o.detail, '') NOT IN ('yellow', 'red')) AS unknown_detail,
         coalesce(o.team, '') <> '' AND o.team <> coalesce(t.home_team, '') AND o.team <> coalesce(t.away_team, '') AS third_team,
         coalesce(o.player, '') = '' AS missing_player,
         coalesce(o.event_id, '') <> '' AND o.id_order > 1 AS repeated_id
  FROM ordered o LEFT JOIN teams t ON o.match_id = t.match_id
),
audit AS (
  UNPIVOT flags ON goal_without_shot, off_pitch, unknown_type, unknown_detail, third_team, missing_player, repeated_id
  INTO NAME rule VALUE broken
)
SELECT seq, match_id, rule FROM audit WHERE broken
