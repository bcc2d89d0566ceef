WITH replies AS (
    SELECT DISTINCT completion_id, coalesce(completion_text, '') AS reply FROM model_completions
), cut AS (
    SELECT *, [regexp_split_to_array(reply, marker)
               FOR marker IN ['<reasoning>\n', '\n</reasoning>\n', '\n<answer>\n', '\n</answer>']] AS pieces
    FROM replies
)
SELECT completion_id,
       IF(regexp_full_match(reply, '<reasoning>\n.*\n</reasoning>\n<answer>\n.*\n</answer>\n\n?'), 0.5, 0)::DOUBLE
           AS strict_reward,
       IF(regexp_matches(reply, '^<reasoning>.*</reasoning>[\p{Z}\t-\r\x{85}]*<answer>.*</answer>'), 0.5, 0)::DOUBLE
           AS loose_reward,
       0.125 * len([each FOR each IN pieces IF len(each) = 2])
           - 0.001 * IF(len(pieces[3]) = 2, length(regexp_split_to_array(reply, '\n</answer>\n')[-1]), 0)
           - 0.001 * IF(len(pieces[4]) = 2, length(pieces[4][2]) - 1, 0) AS tag_reward
FROM cut
