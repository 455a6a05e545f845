-- The first 20 non-blank dump lines split at every comma into three string columns.
SELECT line_id, f[1] AS _c0, f[2] AS _c1, f[3] AS _c2
FROM (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), ',') AS f
      FROM follow_dump_lines
      WHERE NOT regexp_full_match(line, '[ \t\r\n\v\f]*'))
ORDER BY line_id
LIMIT 20
