SELECT suite_run, phase, start_ms, request_label, left(response_message, 80) AS message
FROM request_log
WHERE elapsed_ms IS NOT NULL AND lower(success) IS DISTINCT FROM 'true'
