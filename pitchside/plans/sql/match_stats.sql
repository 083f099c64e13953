-- key: match_id
-- Final statistics per match over counted events.
WITH RECURSIVE /*include:kept_events*/,
base AS (SELECT * FROM kept),
/*include:sided*/,
/*include:final_stats*/
SELECT match_id, minute, home_team, away_team, home_goals, away_goals, home_shots, away_shots, home_shots_on_target, away_shots_on_target, home_fouls, away_fouls, home_corners, away_corners, home_yellow_cards, away_yellow_cards, home_red_cards, away_red_cards, updated_at FROM final_stats
