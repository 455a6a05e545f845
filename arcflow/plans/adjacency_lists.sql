-- Sorted followees of each follower, repeats kept.
SELECT follower_id AS id, list_sort(list(followee_id)) AS successors
FROM follows
GROUP BY follower_id
