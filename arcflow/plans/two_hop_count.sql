-- Length-two walks: sum over vertices of in-degree times out-degree.
WITH i AS (SELECT followee_id AS v, count(*) AS c FROM follows GROUP BY 1),
o AS (SELECT follower_id AS v, count(*) AS c FROM follows GROUP BY 1)
SELECT CAST(coalesce(sum(i.c * o.c), 0) AS BIGINT) AS two_hop_paths
FROM i JOIN o USING (v)
