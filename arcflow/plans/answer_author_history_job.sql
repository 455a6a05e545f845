WITH answers AS (SELECT answer_id, any_value(answerer_id) AS author, any_value(posted_at) AS t FROM answer_stats GROUP BY answer_id),
links AS (SELECT follower_id, followee_id, min(followed_at) AS t FROM follows
          WHERE followed_at IS NOT NULL AND follower_id <> followee_id GROUP BY follower_id, followee_id),
followers AS (SELECT a.answer_id, count(*) AS n FROM answers a JOIN links l ON l.followee_id = a.author AND l.t <= a.t GROUP BY a.answer_id),
following AS (SELECT a.answer_id, count(*) AS n FROM answers a JOIN links l ON l.follower_id = a.author AND l.t <= a.t GROUP BY a.answer_id),
earlier AS (SELECT a.answer_id, count(*) AS n FROM answers a JOIN answers b ON b.author = a.author AND b.t < a.t GROUP BY a.answer_id)
SELECT a.answer_id,
       CASE WHEN a.author IS NOT NULL THEN coalesce(f.n, 0) END AS followers,
       CASE WHEN a.author IS NOT NULL THEN coalesce(g.n, 0) END AS following,
       CASE WHEN a.author IS NOT NULL THEN coalesce(e.n, 0) END AS earlier_answers
FROM answers a LEFT JOIN followers f USING (answer_id) LEFT JOIN following g USING (answer_id) LEFT JOIN earlier e USING (answer_id)
