-- key: match_id, seq
-- atol: 0.00011
WITH RECURSIVE /*include:kept_events*/,
/*include:shots*/,
mirrored AS (
  SELECT match_id, seq, greatest(fx, 100 - fx) AS mx, fy, shot_type FROM shots
),
geo AS (SELECT *, sqrt(pow(100 - mx, 2) + pow(50 - fy, 2)) AS d FROM mirrored)
SELECT match_id, seq, mx AS x, fy AS y, d AS distance, degrees(atan2(7, 1.05 * d)) AS angle, shot_type,
       round(CASE WHEN shot_type = 'penalty' THEN 0.76
               ELSE greatest(0.01, least(0.95, 0.5 * exp(-d / 25.0) * atan2(7.32 * 100 / 105, 1.05 * d) / (pi() / 2)
                    * CASE shot_type WHEN 'header' THEN 0.7 WHEN 'freekick' THEN 0.4 ELSE 1.0 END)) END
         * greatest(0.2, 1 - 0.08 * 2), 4) AS xg
FROM geo
