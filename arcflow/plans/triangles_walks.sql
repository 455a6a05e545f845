-- Closed walks with every edge's multiplicity.
WITH d AS (SELECT DISTINCT follower_id AS s, followee_id AS t FROM follows),
c AS (
  SELECT count(*) AS n
  FROM follows x
  JOIN follows y ON x.followee_id = y.follower_id
  JOIN follows z ON y.followee_id = z.follower_id AND z.followee_id = x.follower_id
  )
SELECT CAST(n AS BIGINT) AS closed_paths, CAST(n // 3 AS BIGINT) AS triangles FROM c
