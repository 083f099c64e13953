-- key: seq
WITH RECURSIVE /*include:kept_events*/,
base AS (SELECT * FROM kept),
/*include:sided*/
SELECT seq, match_id, team, final_home AS home_team, is_home FROM sided
