-- Over a CTE named base (one row per counted event): each match's home team
-- (first non-empty team by seq) and away team (first non-empty team that
-- differs), the teams as known at each event, and each event's side.
home AS (
  SELECT match_id, arg_min(team, seq) AS home_team, min(seq) AS home_seq
  FROM base WHERE coalesce(team, '') <> '' GROUP BY match_id
),
away AS (
  SELECT b.match_id, arg_min(b.team, b.seq) AS away_team, min(b.seq) AS away_seq
  FROM base b JOIN home h ON b.match_id = h.match_id
  WHERE coalesce(b.team, '') <> '' AND b.team <> h.home_team GROUP BY b.match_id
),
sided AS (
  SELECT b.*,
         coalesce(h.home_team, '') AS final_home, coalesce(a.away_team, '') AS final_away,
         CASE WHEN b.seq >= h.home_seq THEN h.home_team ELSE '' END AS home_then,
         CASE WHEN b.seq >= a.away_seq THEN a.away_team ELSE '' END AS away_then,
         coalesce(b.team, '') <> '' AND coalesce(b.team = h.home_team, FALSE) AS is_home
  FROM base b LEFT JOIN home h ON b.match_id = h.match_id LEFT JOIN away a ON b.match_id = a.match_id
)
