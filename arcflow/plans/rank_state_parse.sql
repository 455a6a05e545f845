-- Rank-state lines parsed into page, score and ordered links.
WITH p AS (
  SELECT line_id, string_split(rtrim(line, ' '), ' ') AS f FROM rank_state_lines WHERE line <> ''),
s AS (
  SELECT line_id, f[1] AS id, TRY_CAST(f[2] AS DOUBLE) AS score, f[3:] AS links
  FROM p WHERE len(f) >= 2)
SELECT line_id, id, score, links FROM s WHERE score IS NOT NULL
