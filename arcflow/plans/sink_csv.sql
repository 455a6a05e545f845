-- Written follower-count lines.
SELECT CAST(followee_id AS VARCHAR) || ',' || CAST(count(*) AS VARCHAR) AS line
FROM follows
GROUP BY followee_id
