-- key: match_id, seq
-- atol: 0.0011
WITH RECURSIVE /*include:kept_events*/,
base AS (SELECT * FROM kept),
/*include:sided*/,
/*include:running*/,
/*include:shots*/,
/*include:running_xg*/,
ordered AS (
  SELECT match_id, seq, shot_xg, CAST(shot_xg AS DECIMAL(18, 4)) AS step, xg_home, row_number() OVER (PARTITION BY match_id ORDER BY seq) AS rn FROM running_xg
),
xg_walk AS (
  SELECT match_id, rn, seq, shot_xg,
         CASE WHEN shot_xg IS NULL THEN NULL ELSE round(CASE WHEN xg_home THEN step ELSE 0 END, 3) END AS home_xg,
         CASE WHEN shot_xg IS NULL THEN NULL ELSE round(CASE WHEN xg_home THEN 0 ELSE step END, 3) END AS away_xg
  FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.match_id, o.rn, o.seq, o.shot_xg,
         CASE WHEN o.shot_xg IS NULL THEN NULL
              ELSE round(coalesce(w.home_xg, 0) + CASE WHEN o.xg_home THEN o.step ELSE 0 END, 3) END,
         CASE WHEN o.shot_xg IS NULL THEN NULL
              ELSE round(coalesce(w.away_xg, 0) + CASE WHEN o.xg_home THEN 0 ELSE o.step END, 3) END
  FROM xg_walk w JOIN ordered o ON o.match_id = w.match_id AND o.rn = w.rn + 1
)
SELECT match_id, seq, shot_xg, CAST(home_xg AS DOUBLE) AS home_xg, CAST(away_xg AS DOUBLE) AS away_xg FROM xg_walk
