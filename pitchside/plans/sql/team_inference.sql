-- key: match_id
WITH RECURSIVE /*include:kept_events*/,
base AS (SELECT * FROM kept),
/*include:sided*/
SELECT match_id, any_value(final_home) AS home_team, any_value(final_away) AS away_team,
       CAST(count_if(coalesce(team, '') <> '' AND team <> final_home AND team <> final_away) AS BIGINT) AS third_team_events,
       CAST(count_if(coalesce(team, '') = '') AS BIGINT) AS teamless_events
FROM sided GROUP BY match_id
