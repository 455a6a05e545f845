-- Sorted distinct followees of each follower.
SELECT follower_id AS id, list_sort(list(DISTINCT followee_id)) AS successors
FROM follows
GROUP BY follower_id
