-- key: state_id
-- atol: 0.00011
WITH states_in AS (
  SELECT state_id AS sid, minute, home_goals, away_goals, home_red, away_red FROM state_samples
),
/*include:poisson*/
SELECT sid AS state_id, round(home_win, 4) AS home_win, round(draw, 4) AS draw, round(away_win, 4) AS away_win
FROM win_probs
