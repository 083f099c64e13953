-- key: lookup_id
-- atol: 0.0011
WITH RECURSIVE /*include:kept_events*/,
base AS (SELECT * FROM kept),
/*include:sided*/,
/*include:running*/,
/*include:shots*/,
/*include:running_xg*/,
states_in AS (
  SELECT match_id || '#' || seq AS sid, minute, home_goals, away_goals, home_red_cards AS home_red, away_red_cards AS away_red
  FROM running
),
/*include:poisson*/,
preds AS (
  SELECT r.match_id, r.seq, r.minute, r.ingest_ts, r.home_team, r.away_team, r.home_goals || ' - ' || r.away_goals AS score,
         r.shot_xg AS last_shot_xg, CAST(r.home_xg_d AS DOUBLE) AS home_xg, CAST(r.away_xg_d AS DOUBLE) AS away_xg,
         round(p.home_win, 4) AS home_win, round(p.draw, 4) AS draw, round(p.away_win, 4) AS away_win
  FROM running_xg r JOIN win_probs p ON p.sid = r.match_id || '#' || r.seq
),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY seq DESC) AS rn FROM preds) WHERE rn = 1)
SELECT l.lookup_id, l.match_id,
       CASE WHEN coalesce(l.match_id, '') = '' THEN 'match_id required'
            WHEN p.match_id IS NOT NULL THEN 'ok' ELSE 'no predictions yet' END AS status,
       p.score, p.home_xg, p.away_xg, p.home_win
FROM match_lookups l LEFT JOIN latest p ON l.match_id = p.match_id AND l.match_id <> ''
