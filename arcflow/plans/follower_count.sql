-- Followers per followee: every follow row counts.
SELECT followee_id AS id, CAST(count(*) AS BIGINT) AS followers
FROM follows
GROUP BY followee_id
