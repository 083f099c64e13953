-- Over running and shots: each snapshot's shot xG and true running totals by side.
running_xg AS (
  SELECT r.*, s.xg AS shot_xg,
         coalesce(r.team = r.home_team, FALSE) AS xg_home,
         round(coalesce(sum(CASE WHEN coalesce(r.team = r.home_team, FALSE) THEN CAST(s.xg AS DECIMAL(18, 4)) END) OVER w, 0), 3) AS home_xg_d,
         round(coalesce(sum(CASE WHEN NOT coalesce(r.team = r.home_team, FALSE) THEN CAST(s.xg AS DECIMAL(18, 4)) END) OVER w, 0), 3) AS away_xg_d
  FROM running r LEFT JOIN shots s ON r.match_id = s.match_id AND r.seq = s.seq
  WINDOW w AS (PARTITION BY r.match_id ORDER BY r.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
