-- The four closed-path counts and the textbook triangle count.
WITH d AS (SELECT DISTINCT follower_id AS s, followee_id AS t FROM follows),
ds AS (SELECT * FROM d WHERE s <> t),
w AS (SELECT count(*) AS n FROM follows x JOIN follows y ON x.followee_id = y.follower_id
      JOIN follows z ON y.followee_id = z.follower_id AND z.followee_id = x.follower_id),
pw AS (SELECT count(*) AS n FROM follows x JOIN d y ON x.followee_id = y.s
       JOIN d z ON y.t = z.s AND z.t = x.follower_id),
p AS (SELECT count(*) AS n FROM follows x JOIN follows y ON x.followee_id = y.follower_id
      JOIN d z ON y.followee_id = z.s AND z.t = x.follower_id WHERE x.follower_id <> y.followee_id),
pp AS (SELECT count(*) AS n FROM follows x JOIN d y ON x.followee_id = y.s
       JOIN d z ON y.t = z.s AND z.t = x.follower_id WHERE x.follower_id <> y.t),
s AS (SELECT count(*) AS n FROM ds x JOIN ds y ON x.t = y.s JOIN ds z ON y.t = z.s AND z.t = x.s)
SELECT CAST(w.n AS BIGINT) AS walks, CAST(pw.n AS BIGINT) AS probe_walks, CAST(p.n AS BIGINT) AS paths,
       CAST(pp.n AS BIGINT) AS probe_paths, CAST(s.n // 3 AS BIGINT) AS simple
FROM w, pw, p, pp, s
