-- Every vertex at rank 1.0 with its sorted distinct out-links.
WITH V AS (
  SELECT account_id AS id FROM accounts
  UNION SELECT follower_id FROM follows
  UNION SELECT followee_id FROM follows),
A AS (SELECT follower_id AS id, list_sort(list(DISTINCT followee_id)) AS links FROM follows GROUP BY 1)
SELECT V.id, CAST(1.0 AS DOUBLE) AS rank, coalesce(A.links, CAST([] AS BIGINT[])) AS links
FROM V LEFT JOIN A USING (id)
