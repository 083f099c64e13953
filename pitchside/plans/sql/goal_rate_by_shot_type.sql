-- key: shot_type

WITH s AS (SELECT DISTINCT *, CASE WHEN shot_type_header = 1 THEN 'header' WHEN shot_type_penalty = 1 THEN 'penalty'
                 WHEN shot_type_freekick = 1 THEN 'freekick' ELSE 'foot' END AS st FROM shot_samples)
SELECT st AS shot_type, CAST(count(*) AS BIGINT) AS n_shots, avg(is_goal) AS goal_rate FROM s GROUP BY st
UNION ALL
SELECT 'all', CAST(count(*) AS BIGINT), avg(is_goal) FROM s
