-- key: 
-- atol: 0.00011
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
)
SELECT (SELECT last_shot_xg FROM preds WHERE last_shot_xg IS NOT NULL ORDER BY ingest_ts DESC, seq DESC, match_id DESC LIMIT 1) AS latest_xg,
       (SELECT home_win FROM preds ORDER BY ingest_ts DESC, seq DESC, match_id DESC LIMIT 1) AS latest_home_win,
       (SELECT CAST(count(DISTINCT match_id) AS BIGINT) FROM kept) AS active_matches
