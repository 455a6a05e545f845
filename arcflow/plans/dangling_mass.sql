-- Dangling vertices' starting rank, vertex count and the damped share.
WITH V AS (
  SELECT account_id AS id FROM accounts
  UNION SELECT follower_id FROM follows
  UNION SELECT followee_id FROM follows),
d AS (SELECT count(*) AS m FROM V WHERE id NOT IN (SELECT follower_id FROM follows)),
n AS (SELECT count(*) AS n FROM V)
SELECT CAST(d.m AS DOUBLE) AS dangling_mass, CAST(n.n AS BIGINT) AS vertices,
       CASE WHEN n.n > 0 THEN CAST(0.85 AS DOUBLE) * d.m / n.n ELSE 0.0 END AS share
FROM d, n
