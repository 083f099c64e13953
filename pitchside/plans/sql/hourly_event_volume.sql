-- key: hour
WITH RECURSIVE /*include:kept_events*/
SELECT date_trunc('hour', a.ingest_ts) AS hour, CAST(count(*) AS BIGINT) AS arrivals,
       CAST(count(k.seq) AS BIGINT) AS counted, CAST(count(DISTINCT a.match_id) AS BIGINT) AS matches,
       CAST(count(*) - count(k.seq) AS BIGINT) AS duplicates
FROM arrivals a LEFT JOIN kept k ON a.seq = k.seq GROUP BY 1
