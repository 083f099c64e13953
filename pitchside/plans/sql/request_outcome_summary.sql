-- key: day, service

SELECT CAST(ts AS DATE) AS day, service, CAST(count(*) AS BIGINT) AS n,
       CAST(count_if(outcome = 'ok') AS BIGINT) AS n_ok, CAST(count_if(outcome = 'error') AS BIGINT) AS n_error,
       count_if(outcome = 'error') / count(*) AS error_rate, CAST(count_if(outcome <> 'ok') AS BIGINT) AS n_not_ok
FROM request_log GROUP BY ALL
