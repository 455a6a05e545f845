-- Accounts in no follow row at either end.
WITH ends AS (
  SELECT follower_id AS id FROM follows
  UNION SELECT followee_id FROM follows)
SELECT account_id, handle
FROM accounts
WHERE account_id NOT IN (SELECT id FROM ends)
