-- key: shot_id
-- atol: 0.00011
WITH geometric AS (
  SELECT shot_id, is_goal, round(CASE WHEN st = 'penalty' THEN 0.76
               ELSE greatest(0.01, least(0.95, 0.5 * exp(-distance / 25.0) * atan2(7.32 * 100 / 105, 1.05 * distance) / (pi() / 2)
                    * CASE st WHEN 'header' THEN 0.7 WHEN 'freekick' THEN 0.4 ELSE 1.0 END)) END
         * greatest(0.2, 1 - 0.08 * coalesce(defenders, 2)), 4) AS xg
  FROM (SELECT DISTINCT *, CASE WHEN shot_type_penalty = 1 THEN 'penalty' WHEN shot_type_header = 1 THEN 'header'
                 WHEN shot_type_freekick = 1 THEN 'freekick' ELSE 'foot' END AS st FROM shot_samples)
)
SELECT shot_id, xg, is_goal FROM geometric
