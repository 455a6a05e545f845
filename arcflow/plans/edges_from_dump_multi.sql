-- One text edge per usable pair token, with its 1-based position in the line.
WITH t AS (
  SELECT line_id, list_filter(regexp_split_to_array(line, '[ \t\r\n\f]+'), lambda x: x <> '') AS toks
  FROM follow_dump_lines),
u AS (SELECT line_id, generate_subscripts(toks, 1) AS pos, unnest(toks) AS tok FROM t),
s AS (SELECT line_id, pos, string_split(tok, ',') AS f FROM u)
SELECT line_id, CAST(pos AS INTEGER) AS pos, f[1] AS src, f[2] AS dst
FROM s
WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> ''
