-- Number of accounts per distinct-follower count, zero included.
WITH c AS (
  SELECT followee_id AS id, count(DISTINCT follower_id) AS followers
  FROM follows WHERE follower_id <> followee_id GROUP BY followee_id)
SELECT CAST(coalesce(c.followers, 0) AS BIGINT) AS followers, CAST(count(*) AS BIGINT) AS accounts
FROM accounts a LEFT JOIN c ON a.account_id = c.id
GROUP BY 1
