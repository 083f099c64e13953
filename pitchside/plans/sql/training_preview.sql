-- key: shot_id

SELECT * FROM (SELECT DISTINCT * FROM shot_samples) ORDER BY shot_id LIMIT 10
