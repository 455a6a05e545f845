-- In- and out-degree of every vertex, repeats counted.
WITH ends AS (
  SELECT followee_id AS id, 1 AS i, 0 AS o FROM follows
  UNION ALL
  SELECT follower_id AS id, 0 AS i, 1 AS o FROM follows)
SELECT id, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree
FROM ends
GROUP BY id
