-- Chains of 3 whose ends point to sink vertex 0.
WITH p AS (SELECT account_id AS id, row_number() OVER (ORDER BY account_id) AS pos,
                  count(*) OVER () AS n FROM accounts)
SELECT a.id AS src, CASE WHEN a.pos % 3 = 0 OR a.pos = a.n THEN 0 ELSE b.id END AS dst
FROM p a LEFT JOIN p b ON b.pos = a.pos + 1
