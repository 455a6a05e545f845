-- Directed 3-cycles among distinct follow pairs without self-follows,
-- counted at each account they pass through.
WITH d AS (SELECT DISTINCT follower_id AS s, followee_id AS t FROM follows
           WHERE follower_id <> followee_id)
SELECT x.s AS id, CAST(count(*) AS BIGINT) AS triangles
FROM d x
JOIN d y ON x.t = y.s
JOIN d z ON y.t = z.s AND z.t = x.s
GROUP BY x.s
