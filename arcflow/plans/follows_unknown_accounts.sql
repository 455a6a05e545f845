-- Follow actions naming an account missing from accounts.
WITH f AS (SELECT DISTINCT follow_id, follower_id, followee_id FROM follows),
k AS (
  SELECT f.*,
         follower_id IN (SELECT account_id FROM accounts) AS kf,
         followee_id IN (SELECT account_id FROM accounts) AS ke
  FROM f)
SELECT follow_id, follower_id, followee_id,
       CASE WHEN NOT kf AND NOT ke THEN 'both' WHEN NOT kf THEN 'follower' ELSE 'followee' END AS missing
FROM k
WHERE NOT kf OR NOT ke
