-- key: lookup_id
WITH RECURSIVE /*include:kept_events*/,
base AS (SELECT * FROM kept),
/*include:sided*/,
/*include:final_stats*/
SELECT l.lookup_id, l.match_id,
       CASE WHEN coalesce(l.match_id, '') = '' THEN 'match_id required'
            WHEN s.match_id IS NOT NULL THEN 'ok' ELSE 'match not found' END AS status,
       s.home_team, s.away_team, s.home_goals, s.away_goals, s.minute
FROM match_lookups l LEFT JOIN final_stats s ON l.match_id = s.match_id AND l.match_id <> ''
