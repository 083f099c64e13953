-- key: match_id
-- atol: 0.0011
WITH RECURSIVE /*include:kept_events*/,
base AS (SELECT * FROM kept),
/*include:sided*/,
/*include:running*/,
/*include:shots*/,
/*include:running_xg*/
SELECT match_id, CAST(arg_max(home_xg_d, seq) AS DOUBLE) AS home_xg, CAST(arg_max(away_xg_d, seq) AS DOUBLE) AS away_xg,
       CAST(count(shot_xg) AS BIGINT) AS n_shots
FROM running_xg GROUP BY match_id
