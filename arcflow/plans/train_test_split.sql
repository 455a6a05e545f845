-- Repeatable 70/30 split of labelled answers by an md5 bucket of the id.
SELECT DISTINCT answer_id,
       CAST('0x' || substr(md5('42:' || CAST(answer_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 70 AS is_train
FROM answer_stats
WHERE quality IS NOT NULL AND answerer_reputation IS NOT NULL AND word_count IS NOT NULL
  AND question_answer_count IS NOT NULL AND question_score IS NOT NULL AND asker_reputation IS NOT NULL
