-- Every follow row turned around.
SELECT follow_id, followee_id AS src, follower_id AS dst
FROM follows
