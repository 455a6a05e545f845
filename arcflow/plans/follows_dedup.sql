-- One row per follow action.
SELECT DISTINCT ON (follow_id) follow_id, follower_id, followee_id, followed_at, ingested_at, client
FROM follows
