-- Length-two walks of the dump graph from degrees.
WITH l AS (
  SELECT line_id, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM follow_dump_lines
  WHERE NOT regexp_full_match(line, '[ \t\r\n\v\f]*')),
e AS (SELECT line_id, f[1] AS src, f[2] AS dst FROM l WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> ''),
i AS (SELECT dst AS v, count(*) AS c FROM e GROUP BY 1),
o AS (SELECT src AS v, count(*) AS c FROM e GROUP BY 1)
SELECT CAST(coalesce(sum(i.c * o.c), 0) AS BIGINT) AS two_hop_paths FROM i JOIN o USING (v)
