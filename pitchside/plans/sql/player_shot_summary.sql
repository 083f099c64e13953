-- key: team, player
-- atol: 0.0011
WITH RECURSIVE /*include:kept_events*/,
/*include:shots*/
SELECT coalesce(team, '') AS team, coalesce(player, '') AS player,
       CAST(count_if(event_type = 'shot') AS BIGINT) AS shots,
       CAST(count_if(event_type = 'shot' AND coalesce(detail, '') = 'on_target') AS BIGINT) AS on_target,
       CAST(count_if(event_type = 'goal') AS BIGINT) AS goals,
       CAST(round(sum(CAST(xg AS DECIMAL(18, 4))), 3) AS DOUBLE) AS xg,
       CAST(count(DISTINCT match_id) AS BIGINT) AS matches
FROM shots GROUP BY 1, 2
