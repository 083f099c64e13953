-- key: match_id
WITH RECURSIVE /*include:kept_events*/,
prior AS (
  SELECT match_id, minute, max(minute) OVER (PARTITION BY match_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM kept
)
SELECT match_id, CAST(count(*) AS BIGINT) AS n_late, CAST(max(prev_max - minute) AS BIGINT) AS max_lag
FROM prior WHERE prev_max > minute GROUP BY match_id
