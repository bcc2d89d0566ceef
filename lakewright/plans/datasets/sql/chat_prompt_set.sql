SELECT question_id,
       [{role: 'system', content: 'Think in reasoning tags, then reply in answer tags.'},
        {role: 'user', content: question}] AS prompt,
       regexp_replace(string_split(worked_answer, '####')[2], '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g')
           AS gold_answer
FROM model_completions
QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY completion_id) = 1
