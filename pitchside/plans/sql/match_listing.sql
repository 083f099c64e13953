-- key: match_id
WITH RECURSIVE /*include:kept_events*/,
/*include:decoded*/
SELECT match_id, home_team, away_team, home_goals, away_goals, minute, CAST(count(*) OVER () AS BIGINT) AS n_listed
FROM decoded WHERE match_id IN (SELECT match_id FROM kept)
