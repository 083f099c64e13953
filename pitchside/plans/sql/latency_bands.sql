-- key: window_start, service, operation, model
-- atol: 0.000001
WITH p95 AS (
  SELECT to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start, service, operation, model,
         CAST(count(duration_ms) AS BIGINT) AS n, quantile_cont(duration_ms, 0.95) AS p95_ms
  FROM request_log WHERE duration_ms IS NOT NULL GROUP BY ALL
)
SELECT window_start, service, operation, model, p95_ms / 1000 AS p95_s,
       CASE WHEN p95_ms / 1000 < 0.1 THEN 'green' WHEN p95_ms / 1000 < 0.5 THEN 'yellow' ELSE 'red' END AS band
FROM p95
