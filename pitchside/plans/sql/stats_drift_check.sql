-- key: match_id
WITH RECURSIVE /*include:kept_events*/,
base AS (SELECT * FROM kept),
/*include:sided*/,
/*include:final_stats*/,
/*include:decoded*/
SELECT * FROM (
  SELECT d.match_id,
         CAST((d.home_team IS DISTINCT FROM s.home_team)::INT + (d.away_team IS DISTINCT FROM s.away_team)::INT
  
              + (d.home_goals <> s.home_goals)::INT
              + (d.away_goals <> s.away_goals)::INT
              + (d.home_shots <> s.home_shots)::INT
              + (d.away_shots <> s.away_shots)::INT
              + (d.home_shots_on_target <> s.home_shots_on_target)::INT
              + (d.away_shots_on_target <> s.away_shots_on_target)::INT
              + (d.home_fouls <> s.home_fouls)::INT
              + (d.away_fouls <> s.away_fouls)::INT
              + (d.home_corners <> s.home_corners)::INT
              + (d.away_corners <> s.away_corners)::INT
              + (d.home_yellow_cards <> s.home_yellow_cards)::INT
              + (d.away_yellow_cards <> s.away_yellow_cards)::INT
              + (d.home_red_cards <> s.home_red_cards)::INT
              + (d.away_red_cards <> s.away_red_cards)::INT AS INTEGER) AS n_diff,
         d.home_goals || ' - ' || d.away_goals AS goals_saved,
         s.home_goals || ' - ' || s.away_goals AS goals_now
  FROM decoded d JOIN final_stats s ON d.match_id = s.match_id
) WHERE n_diff > 0
