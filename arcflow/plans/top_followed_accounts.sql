-- The 100 followees with most distinct followers, ties by lower id.
WITH c AS (
  SELECT followee_id AS id, count(DISTINCT follower_id) AS followers
  FROM follows WHERE follower_id <> followee_id GROUP BY followee_id),
r AS (SELECT id, followers, row_number() OVER (ORDER BY followers DESC, id) AS position FROM c)
SELECT CAST(r.position AS INTEGER) AS position, r.id, a.handle, CAST(r.followers AS BIGINT) AS followers
FROM r LEFT JOIN accounts a ON a.account_id = r.id
WHERE r.position <= 100
