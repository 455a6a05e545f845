-- Distinct follower-followee pairs.
SELECT DISTINCT follower_id AS src, followee_id AS dst
FROM follows
