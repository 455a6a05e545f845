-- Closed walks under the exclusive id cap 1000.
WITH l AS (
  SELECT line_id, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM follow_dump_lines
  WHERE NOT regexp_full_match(line, '[ \t\r\n\v\f]*')),
e AS (SELECT line_id, f[1] AS src, f[2] AS dst FROM l WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> ''),
k AS (SELECT * FROM e WHERE regexp_full_match(src, '[+-]?[0-9]+') AND regexp_full_match(dst, '[+-]?[0-9]+')
      AND TRY_CAST(src AS BIGINT) < 1000 AND TRY_CAST(dst AS BIGINT) < 1000),
d AS (SELECT DISTINCT src, dst FROM k),
c AS (
  SELECT count(*) AS n
  FROM k x
  JOIN k y ON x.dst = y.src
  JOIN k z ON y.dst = z.src AND z.dst = x.src
  )
SELECT CAST(n AS BIGINT) AS closed_paths, CAST(n // 3 AS BIGINT) AS triangles FROM c
