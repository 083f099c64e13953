-- key: model
WITH geometric AS (
  SELECT shot_id, is_goal, round(CASE WHEN st = 'penalty' THEN 0.76
               ELSE greatest(0.01, least(0.95, 0.5 * exp(-distance / 25.0) * atan2(7.32 * 100 / 105, 1.05 * distance) / (pi() / 2)
                    * CASE st WHEN 'header' THEN 0.7 WHEN 'freekick' THEN 0.4 ELSE 1.0 END)) END
         * greatest(0.2, 1 - 0.08 * coalesce(defenders, 2)), 4) AS xg
  FROM (SELECT DISTINCT *, CASE WHEN shot_type_penalty = 1 THEN 'penalty' WHEN shot_type_header = 1 THEN 'header'
                 WHEN shot_type_freekick = 1 THEN 'freekick' ELSE 'foot' END AS st FROM shot_samples)
),
states_in AS (
  SELECT state_id AS sid, minute, home_goals, away_goals, home_red, away_red FROM state_samples
),
/*include:poisson*/,
xg_rate AS (SELECT avg(is_goal) AS rate FROM geometric),
xg_row AS (
  SELECT 'xg' AS model,
         avg(-ln(CASE WHEN is_goal = 1 THEN greatest(1e-15, least(1 - 1e-15, xg)) ELSE 1 - greatest(1e-15, least(1 - 1e-15, xg)) END)) AS log_loss,
         avg(pow(xg - is_goal, 2)) AS brier_score,
         avg(-ln(CASE WHEN is_goal = 1 THEN greatest(1e-15, least(1 - 1e-15, rate)) ELSE 1 - greatest(1e-15, least(1 - 1e-15, rate)) END)) AS baseline_log_loss,
         avg(pow(rate - is_goal, 2)) AS baseline_brier_score
  FROM geometric, xg_rate
),
shares AS (
  SELECT avg((result = 'home_win')::INT) AS sh, avg((result = 'draw')::INT) AS sd, avg((result = 'away_win')::INT) AS sa
  FROM state_samples
),
win_row AS (
  SELECT 'win_probability' AS model,
         avg(-ln(greatest(1e-15, CASE s.result WHEN 'home_win' THEN p.home_win WHEN 'draw' THEN p.draw ELSE p.away_win END))) AS log_loss,
         avg(pow(p.home_win - (s.result = 'home_win')::INT, 2) + pow(p.draw - (s.result = 'draw')::INT, 2)
             + pow(p.away_win - (s.result = 'away_win')::INT, 2)) AS brier_score,
         avg(-ln(greatest(1e-15, CASE s.result WHEN 'home_win' THEN sh WHEN 'draw' THEN sd ELSE sa END))) AS baseline_log_loss,
         avg(pow(sh - (s.result = 'home_win')::INT, 2) + pow(sd - (s.result = 'draw')::INT, 2)
             + pow(sa - (s.result = 'away_win')::INT, 2)) AS baseline_brier_score
  FROM win_probs p JOIN state_samples s ON p.sid = s.state_id, shares
)
SELECT *, log_loss < baseline_log_loss AS beats_baseline FROM xg_row
UNION ALL
SELECT *, log_loss < baseline_log_loss AS beats_baseline FROM win_row
