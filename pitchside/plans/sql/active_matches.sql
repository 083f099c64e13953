-- key: match_id
WITH RECURSIVE /*include:kept_events*/
SELECT match_id, CAST(count(*) OVER () AS BIGINT) AS n_active FROM (SELECT DISTINCT match_id FROM kept)
