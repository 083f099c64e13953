-- key: query_id
-- atol: 0.00011

WITH q AS (
  SELECT query_id, coalesce(x, 85.0) AS x, coalesce(y, 50.0) AS y, coalesce(shot_type, 'foot') AS shot_type
  FROM what_if_shots
),
t AS (
  SELECT *, CASE WHEN contains(coalesce(shot_type, ''), 'header') THEN 'header'
              WHEN contains(coalesce(shot_type, ''), 'freekick') THEN 'freekick'
              WHEN contains(coalesce(shot_type, ''), 'penalty') THEN 'penalty' ELSE 'foot' END AS st,
         sqrt(pow(100 - x, 2) + pow(50 - y, 2)) AS d FROM q
)
SELECT query_id, x, y, shot_type, round(CASE WHEN st = 'penalty' THEN 0.76
               ELSE greatest(0.01, least(0.95, 0.5 * exp(-d / 25.0) * atan2(7.32 * 100 / 105, 1.05 * d) / (pi() / 2)
                    * CASE st WHEN 'header' THEN 0.7 WHEN 'freekick' THEN 0.4 ELSE 1.0 END)) END
         * greatest(0.2, 1 - 0.08 * 2), 4) AS xg FROM t
