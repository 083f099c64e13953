-- key: 
WITH states_in AS (
  SELECT state_id AS sid, minute, home_goals, away_goals, home_red, away_red FROM state_samples
),
/*include:poisson*/
SELECT avg(pow(p.home_win - (s.result = 'home_win')::INT, 2) + pow(p.draw - (s.result = 'draw')::INT, 2)
           + pow(p.away_win - (s.result = 'away_win')::INT, 2)) AS brier_score,
       CAST(count(*) AS BIGINT) AS n
FROM win_probs p JOIN state_samples s ON p.sid = s.state_id
