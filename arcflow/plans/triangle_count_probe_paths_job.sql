-- First edges extended by distinct successors c != a, closed by any edge.
WITH l AS (
  SELECT line_id, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM follow_dump_lines
  WHERE NOT regexp_full_match(line, '[ \t\r\n\v\f]*')),
e AS (SELECT line_id, f[1] AS src, f[2] AS dst FROM l WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> ''),
d AS (SELECT DISTINCT src, dst FROM e),
c AS (
  SELECT count(*) AS n
  FROM e x
  JOIN d y ON x.dst = y.src
  JOIN d z ON y.dst = z.src AND z.dst = x.src
  WHERE x.src <> y.dst)
SELECT CAST(n AS BIGINT) AS closed_paths, CAST(n // 3 AS BIGINT) AS triangles FROM c
