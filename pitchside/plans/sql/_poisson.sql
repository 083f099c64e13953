-- Over states_in(sid, minute, home_goals, away_goals, home_red, away_red): the
-- remaining-goals law. Poisson means 1.5r and 1.3r with r = (90 - minute) / 90
-- clamped to [0, 1], 0 to 15 goals a side, red cards scaling the drawn counts.
goal_counts AS (SELECT range AS k FROM range(0, 16)),
law AS (
  SELECT sid, home_goals, away_goals, home_red, away_red,
         greatest(0.0, least(1.0, (90.0 - minute) / 90.0)) AS r
  FROM states_in
),
grid AS (
  SELECT l.sid, l.home_goals, l.away_goals, l.home_red, l.away_red, gh.k AS h, ga.k AS a,
         exp(-1.5 * l.r) * pow(1.5 * l.r, gh.k) / CAST(factorial(CAST(gh.k AS INTEGER)) AS DOUBLE)
         * exp(-1.3 * l.r) * pow(1.3 * l.r, ga.k) / CAST(factorial(CAST(ga.k AS INTEGER)) AS DOUBLE) AS mass
  FROM law l, goal_counts gh, goal_counts ga
),
moved AS (
  SELECT sid, home_goals, away_goals, away_red, mass,
         CASE WHEN home_red > 0 THEN floor(0.6 * h) ELSE h END AS h1,
         CASE WHEN home_red > 0 THEN floor(1.3 * a) ELSE a END AS a1
  FROM grid
),
finals AS (
  SELECT sid, mass,
         home_goals + CASE WHEN away_red > 0 THEN floor(1.3 * h1) ELSE h1 END AS fh,
         away_goals + CASE WHEN away_red > 0 THEN floor(0.6 * a1) ELSE a1 END AS fa
  FROM moved
),
win_probs AS (
  SELECT sid,
         sum(CASE WHEN fh > fa THEN mass ELSE 0 END) / sum(mass) AS home_win,
         sum(CASE WHEN fh = fa THEN mass ELSE 0 END) / sum(mass) AS draw,
         sum(CASE WHEN fh < fa THEN mass ELSE 0 END) / sum(mass) AS away_win
  FROM finals GROUP BY sid
)
