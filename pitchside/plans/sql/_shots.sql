-- Over kept: counted shots and goals with serving features and formula xG (defenders 2).
shot_in AS (
  SELECT match_id, seq, event_type, team, player, minute, detail, ingest_ts,
         coalesce(x, 80.0) AS fx, coalesce(y, 50.0) AS fy,
         CASE WHEN contains(coalesce(detail, ''), 'header') THEN 'header'
              WHEN contains(coalesce(detail, ''), 'freekick') THEN 'freekick'
              WHEN contains(coalesce(detail, ''), 'penalty') THEN 'penalty' ELSE 'foot' END AS shot_type
  FROM kept WHERE event_type IN ('shot', 'goal')
),
shot_geo AS (
  SELECT *, sqrt(pow(100 - fx, 2) + pow(50 - fy, 2)) AS distance FROM shot_in
),
shots AS (
  SELECT *, degrees(atan2(7, 1.05 * distance)) AS angle,
         round(CASE WHEN shot_type = 'penalty' THEN 0.76
               ELSE greatest(0.01, least(0.95, 0.5 * exp(-distance / 25.0) * atan2(7.32 * 100 / 105, 1.05 * distance) / (pi() / 2)
                    * CASE shot_type WHEN 'header' THEN 0.7 WHEN 'freekick' THEN 0.4 ELSE 1.0 END)) END
         * greatest(0.2, 1 - 0.08 * 2), 4) AS xg
  FROM shot_geo
)
