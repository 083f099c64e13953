-- key: 
WITH states_in AS (
  SELECT state_id AS sid, minute, home_goals, away_goals, home_red, away_red FROM state_samples
),
/*include:poisson*/
SELECT avg(-ln(greatest(1e-15, CASE s.result WHEN 'home_win' THEN p.home_win WHEN 'draw' THEN p.draw ELSE p.away_win END))) AS log_loss,
       CAST(count(*) AS BIGINT) AS n
FROM win_probs p JOIN state_samples s ON p.sid = s.state_id
