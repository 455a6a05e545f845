-- One damped step from all-ones ranks, before dangling redistribution.
WITH V AS (
  SELECT account_id AS id FROM accounts
  UNION SELECT follower_id FROM follows
  UNION SELECT followee_id FROM follows),
o AS (SELECT follower_id, count(*) AS c FROM follows GROUP BY 1),
x AS (SELECT f.followee_id AS id, sum(CAST(1.0 AS DOUBLE) / o.c) AS s
      FROM follows f JOIN o USING (follower_id) GROUP BY 1)
SELECT V.id, CAST(0.15 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(x.s, 0.0) AS rank
FROM V LEFT JOIN x USING (id)
