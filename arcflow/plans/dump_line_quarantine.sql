-- Non-blank dump lines that give no edge, with the reason.
WITH l AS (
  SELECT line_id, file, line_no, line, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM follow_dump_lines
  WHERE NOT regexp_full_match(line, '[ \t\r\n\v\f]*'))
SELECT line_id, file, line_no, line,
       CASE WHEN len(f) < 2 THEN 'missing_field' ELSE 'empty_id' END AS reason
FROM l
WHERE len(f) < 2 OR f[1] = '' OR f[2] = ''
