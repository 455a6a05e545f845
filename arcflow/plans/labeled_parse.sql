-- Valid labelled answer lines: integer id, label 0-2, five decimal features.
WITH p AS (SELECT line_id, string_split(line, ',') AS f FROM answer_lines),
q AS (
  SELECT line_id, f[1] AS id, f[2] AS label, string_split(f[3], ' ') AS feats
  FROM p WHERE len(f) = 3)
SELECT line_id, CAST(id AS BIGINT) AS id, CAST(label AS DOUBLE) AS label,
       [CAST(x AS DOUBLE) FOR x IN feats] AS features
FROM q
WHERE regexp_full_match(id, '[+-]?[0-9]+')
  AND regexp_full_match(label, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
  AND CAST(label AS DOUBLE) IN (0.0, 1.0, 2.0)
  AND len(feats) = 5
  AND list_bool_and([regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') FOR x IN feats])
