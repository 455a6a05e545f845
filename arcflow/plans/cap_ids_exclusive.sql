-- Follow edges with both ids below the example cap.
SELECT follow_id, follower_id AS src, followee_id AS dst
FROM follows
WHERE follower_id < 1000002000000 AND followee_id < 1000002000000
