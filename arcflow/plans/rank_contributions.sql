-- The share 1/out(src) passed along every follow row.
WITH o AS (SELECT follower_id, count(*) AS c FROM follows GROUP BY 1)
SELECT f.follower_id AS src, f.followee_id AS dst, CAST(1.0 AS DOUBLE) / o.c AS contribution
FROM follows f JOIN o USING (follower_id)
