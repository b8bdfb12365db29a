WITH typed AS (
    SELECT 'logger' AS origin, dot_id FROM clean_missions UNION SELECT 'form', dot_id FROM tidy_forms
)
SELECT origin, old_id, token_no, side, dot_id FROM (${device_tokens(typed)})
