-- key: match_id
WITH RECURSIVE /*include:kept_events*/,
counts AS (SELECT match_id, count(*) AS n FROM kept GROUP BY match_id)
SELECT match_id, CAST(n AS BIGINT) AS n_events, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, match_id) AS INTEGER) AS rank
FROM counts QUALIFY rank <= 20
