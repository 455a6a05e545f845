-- Followers per followee over all pair tokens (trailing empty fields dropped).
WITH t AS (
  SELECT unnest(list_filter(regexp_split_to_array(line, '[ \t\r\n\f]+'), lambda x: x <> '')) AS tok
  FROM follow_dump_lines),
f AS (SELECT (string_split(regexp_replace(tok, ',+$', ''), ','))[2] AS id FROM t)
SELECT id, CAST(count(*) AS BIGINT) AS followers
FROM f WHERE id IS NOT NULL AND id <> ''
GROUP BY id
