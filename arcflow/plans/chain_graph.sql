-- Accounts by ascending id in chains of 3: p -> p+1 unless p is a chain end.
WITH p AS (SELECT account_id AS id, row_number() OVER (ORDER BY account_id) AS pos FROM accounts)
SELECT a.id AS src, b.id AS dst
FROM p a JOIN p b ON b.pos = a.pos + 1
WHERE a.pos % 3 <> 0
