-- key: window_start, service, operation, model, outcome

SELECT date_trunc('minute', ts) AS window_start, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end,
       service, operation, model, outcome, CAST(count(*) AS BIGINT) AS n, count(*) / 60.0 AS rate
FROM request_log GROUP BY ALL
