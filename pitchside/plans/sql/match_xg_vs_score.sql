-- key: match_id
-- atol: 0.0011
WITH RECURSIVE /*include:kept_events*/,
base AS (SELECT * FROM kept),
/*include:sided*/,
/*include:running*/,
/*include:shots*/,
/*include:running_xg*/,
/*include:final_stats*/,
txg AS (SELECT match_id, CAST(arg_max(home_xg_d, seq) AS DOUBLE) AS home_xg, CAST(arg_max(away_xg_d, seq) AS DOUBLE) AS away_xg
        FROM running_xg GROUP BY match_id)
SELECT s.match_id, s.home_goals, s.away_goals, t.home_xg, t.away_xg,
       s.home_goals - t.home_xg AS home_diff, s.away_goals - t.away_xg AS away_diff
FROM final_stats s JOIN txg t ON s.match_id = t.match_id
