-- key: match_id, seq
WITH RECURSIVE /*include:kept_events*/,
base AS (SELECT * FROM kept),
/*include:sided*/,
/*include:running*/,
state_feats AS (
  SELECT match_id, seq, minute, home_goals, away_goals, home_goals - away_goals AS goal_diff,
         home_shots, away_shots, home_shots_on_target, away_shots_on_target, home_shots - away_shots AS shot_diff,
         home_corners, away_corners, home_fouls, away_fouls, home_yellow_cards AS home_yellow,
         away_yellow_cards AS away_yellow, home_red_cards AS home_red, away_red_cards AS away_red
  FROM running
)
SELECT * FROM state_feats
