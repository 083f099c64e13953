-- key: match_id, seq
-- atol: 0.0011
WITH RECURSIVE /*include:kept_events*/,
base AS (SELECT * FROM kept),
/*include:sided*/,
/*include:running*/,
/*include:shots*/,
/*include:running_xg*/
SELECT match_id, seq, shot_xg, CAST(home_xg_d AS DOUBLE) AS home_xg, CAST(away_xg_d AS DOUBLE) AS away_xg FROM running_xg
