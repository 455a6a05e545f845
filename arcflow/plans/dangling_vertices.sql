-- Vertices (accounts and follow endpoints) that follow nobody.
WITH v AS (
  SELECT account_id AS id FROM accounts
  UNION SELECT follower_id FROM follows
  UNION SELECT followee_id FROM follows)
SELECT id FROM v
WHERE id NOT IN (SELECT follower_id FROM follows)
