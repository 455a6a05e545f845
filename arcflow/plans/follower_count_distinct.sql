-- Distinct followers per followee, self-follows excluded.
SELECT followee_id AS id, CAST(count(DISTINCT follower_id) AS BIGINT) AS followers
FROM follows
WHERE follower_id <> followee_id
GROUP BY followee_id
