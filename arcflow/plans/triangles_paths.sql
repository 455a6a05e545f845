-- Open paths (a != c) closed by at least one edge.
WITH d AS (SELECT DISTINCT follower_id AS s, followee_id AS t FROM follows),
c AS (
  SELECT count(*) AS n
  FROM follows x
  JOIN follows y ON x.followee_id = y.follower_id
  JOIN d z ON y.followee_id = z.s AND z.t = x.follower_id
  WHERE x.follower_id <> y.followee_id)
SELECT CAST(n AS BIGINT) AS closed_paths, CAST(n // 3 AS BIGINT) AS triangles FROM c
