-- Pairs a < b following each other.
SELECT DISTINCT x.follower_id AS a, x.followee_id AS b
FROM follows x JOIN follows y
  ON x.follower_id = y.followee_id AND x.followee_id = y.follower_id
WHERE x.follower_id < x.followee_id
