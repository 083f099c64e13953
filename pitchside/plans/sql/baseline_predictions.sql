-- key: shot_id
WITH split AS (
  SELECT DISTINCT shot_id, match_id, is_goal,
         CASE WHEN CAST(('0x' || substr(md5('42:' || match_id), 1, 15)) AS UBIGINT) / pow(16, 15) < 0.2
              THEN 'test' ELSE 'train' END AS split
  FROM shot_samples
)
SELECT shot_id, is_goal, (SELECT avg(is_goal) FROM split WHERE split = 'train') AS baseline_p
FROM split WHERE split = 'test'
