-- First edges extended by distinct successors c != a, closed by any edge.
WITH d AS (SELECT DISTINCT follower_id AS s, followee_id AS t FROM follows),
c AS (
  SELECT count(*) AS n
  FROM follows x
  JOIN d y ON x.followee_id = y.s
  JOIN d z ON y.t = z.s AND z.t = x.follower_id
  WHERE x.follower_id <> y.t)
SELECT CAST(n AS BIGINT) AS closed_paths, CAST(n // 3 AS BIGINT) AS triangles FROM c
