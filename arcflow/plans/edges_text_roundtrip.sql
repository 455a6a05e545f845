-- Every follow row as a text edge, as it reads back after a write.
SELECT CAST(follower_id AS VARCHAR) AS src, CAST(followee_id AS VARCHAR) AS dst FROM follows
