-- Directed 3-cycles among distinct pairs without self-follows.
WITH d AS (SELECT DISTINCT follower_id AS s, followee_id AS t FROM follows WHERE follower_id <> followee_id),
c AS (
  SELECT count(*) AS n
  FROM d x JOIN d y ON x.t = y.s JOIN d z ON y.t = z.s AND z.t = x.s)
SELECT CAST(n AS BIGINT) AS closed_paths, CAST(n // 3 AS BIGINT) AS triangles FROM c
