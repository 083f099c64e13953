-- key: match_id
-- atol: 0.0011
WITH RECURSIVE /*include:kept_events*/,
base AS (SELECT * FROM kept),
/*include:sided*/,
/*include:running*/,
/*include:shots*/,
/*include:running_xg*/,
paired AS (
  SELECT *, event_type = 'goal'
            AND coalesce(lag(event_type) OVER o = 'shot' AND coalesce(lag(team) OVER o, '') = coalesce(team, '')
                         AND coalesce(lag(player) OVER o, '') = coalesce(player, '') AND lag(minute) OVER o IS NOT DISTINCT FROM minute, FALSE) AS is_paired
  FROM running_xg WINDOW o AS (PARTITION BY match_id ORDER BY seq)
)
SELECT match_id,
       CAST(round(coalesce(sum(CASE WHEN xg_home AND NOT is_paired THEN CAST(shot_xg AS DECIMAL(18, 4)) END), 0), 3) AS DOUBLE) AS home_xg,
       CAST(round(coalesce(sum(CASE WHEN NOT xg_home AND NOT is_paired THEN CAST(shot_xg AS DECIMAL(18, 4)) END), 0), 3) AS DOUBLE) AS away_xg,
       CAST(count_if(shot_xg IS NOT NULL AND NOT is_paired) AS BIGINT) AS n_chances
FROM paired GROUP BY match_id
