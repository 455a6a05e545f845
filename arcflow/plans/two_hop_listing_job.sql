-- Every two-hop path a != c of the dump graph, as text.
WITH l AS (
  SELECT line_id, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM follow_dump_lines
  WHERE NOT regexp_full_match(line, '[ \t\r\n\v\f]*')),
e AS (SELECT line_id, f[1] AS src, f[2] AS dst FROM l WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> '')
SELECT x.src, x.dst AS mid, y.dst
FROM e x JOIN e y ON x.dst = y.src
WHERE x.src <> y.dst
