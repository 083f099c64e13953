-- key: match_id
WITH RECURSIVE /*include:kept_events*/,
base AS (SELECT * FROM kept),
/*include:sided*/,
/*include:final_stats*/
SELECT match_id, home_team, away_team, home_goals || ' - ' || away_goals AS score,
       CASE WHEN home_goals > away_goals THEN 'home_win' WHEN home_goals < away_goals THEN 'away_win' ELSE 'draw' END AS result
FROM final_stats
