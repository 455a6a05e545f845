-- Followers per followee with one pair per line (trailing empty fields dropped).
WITH f AS (
  SELECT (string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ','))[2] AS id
  FROM follow_dump_lines)
SELECT id, CAST(count(*) AS BIGINT) AS followers
FROM f WHERE id IS NOT NULL AND id <> ''
GROUP BY id
