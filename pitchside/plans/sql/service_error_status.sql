-- key: service, started_at
WITH bounds AS (
  SELECT service, time_bucket(INTERVAL 5 MINUTE, min(ts)) AS first, time_bucket(INTERVAL 5 MINUTE, max(ts)) AS last
  FROM request_log GROUP BY service
),
windows AS (SELECT service, unnest(generate_series(first, last, INTERVAL 5 MINUTE)) AS w FROM bounds),
banded AS (
  SELECT w.service, w.w, count(r.ts) AS n, count(*) FILTER (r.outcome = 'error') AS errors
  FROM windows w LEFT JOIN request_log r ON r.service = w.service AND time_bucket(INTERVAL 5 MINUTE, r.ts) = w.w
  GROUP BY w.service, w.w
),
runs AS (
  SELECT *, errors > 0 AS red, row_number() OVER (PARTITION BY service ORDER BY w)
            - row_number() OVER (PARTITION BY service, errors > 0 ORDER BY w) AS run
  FROM banded
)
SELECT service, min(w) AS started_at, max(w) + INTERVAL 5 MINUTE AS ended_at, CASE WHEN red THEN 'red' ELSE 'green' END AS band,
       CAST(sum(n) AS BIGINT) AS n_requests, CAST(sum(errors) AS BIGINT) AS n_errors
FROM runs GROUP BY service, red, run
