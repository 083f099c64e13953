-- key: band
WITH states_in AS (
  SELECT state_id AS sid, minute, home_goals, away_goals, home_red, away_red FROM state_samples
),
/*include:poisson*/,
rounded AS (
  SELECT p.sid, round(p.home_win, 4) AS home_win, s.result FROM win_probs p JOIN state_samples s ON p.sid = s.state_id
)
SELECT CAST(least(floor(home_win * 10), 9) AS INTEGER) AS band, CAST(count(*) AS BIGINT) AS n,
       avg(home_win) AS mean_predicted, avg((result = 'home_win')::INT) AS observed
FROM rounded GROUP BY 1
