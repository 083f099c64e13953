-- key: match_id
-- Final counters per match over every distinct arrival, no redelivery removal.
WITH RECURSIVE /*include:kept_events*/,
base AS (SELECT * FROM arrivals),
/*include:sided*/,
/*include:final_stats*/
SELECT match_id, home_team, away_team, home_goals, away_goals, home_shots, away_shots, home_shots_on_target, away_shots_on_target, home_fouls, away_fouls, home_corners, away_corners, home_yellow_cards, away_yellow_cards, home_red_cards, away_red_cards FROM final_stats
