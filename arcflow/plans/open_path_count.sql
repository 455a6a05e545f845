-- Number of distinct-second-hop open paths.
WITH d AS (SELECT DISTINCT follower_id AS s, followee_id AS t FROM follows)
SELECT CAST(count(*) AS BIGINT) AS open_paths
FROM follows x JOIN d ON x.followee_id = d.s
WHERE x.follower_id <> d.t
