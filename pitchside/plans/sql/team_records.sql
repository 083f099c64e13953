-- key: team
-- atol: 0.0011
WITH RECURSIVE /*include:kept_events*/,
base AS (SELECT * FROM kept),
/*include:sided*/,
/*include:final_stats*/,
/*include:running*/,
/*include:shots*/,
/*include:running_xg*/,
xg AS (SELECT match_id, arg_max(home_xg_d, seq) AS home_xg, arg_max(away_xg_d, seq) AS away_xg FROM running_xg GROUP BY match_id),
played AS (
  SELECT home_team AS team, home_goals AS f, away_goals AS a, home_xg AS xf, away_xg AS xa, match_id, home_team, away_team
  FROM final_stats JOIN xg USING (match_id)
  UNION ALL
  SELECT away_team, away_goals, home_goals, away_xg, home_xg, match_id, home_team, away_team FROM final_stats JOIN xg USING (match_id)
)
SELECT team, count(*) AS played, CAST(count_if(f > a) AS BIGINT) AS won, CAST(count_if(f = a) AS BIGINT) AS drawn,
       CAST(count_if(f < a) AS BIGINT) AS lost, CAST(sum(f) AS BIGINT) AS goals_for, CAST(sum(a) AS BIGINT) AS goals_against,
       CAST(sum(xf) AS DOUBLE) AS xg_for, CAST(sum(xa) AS DOUBLE) AS xg_against
FROM played WHERE match_id <> '' AND home_team <> '' AND away_team <> '' GROUP BY team
