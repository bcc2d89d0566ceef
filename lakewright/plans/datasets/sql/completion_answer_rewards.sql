WITH raw AS (
    SELECT DISTINCT completion_id, question_id, string_split(worked_answer, '####')[2] AS gold,
           string_split(string_split(coalesce(completion_text, ''), '<answer>')[-1], '</answer>')[1] AS answer
    FROM model_completions
)
SELECT completion_id, question_id,
       regexp_replace(answer, '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g') AS extracted,
       regexp_replace(gold, '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g') AS gold_answer,
       IF(extracted = gold_answer, 2, 0)::DOUBLE AS correct_reward,
       IF(regexp_full_match(extracted, '\p{Nd}+'), 0.5, 0)::DOUBLE AS digit_reward
FROM raw
