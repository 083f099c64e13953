-- key: result

SELECT result, CAST(count(*) AS BIGINT) AS n, count(*) / sum(count(*)) OVER () AS share
FROM state_samples GROUP BY result
