-- uses: judged_edits
WITH deciding AS (
    FROM judged_edits WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY sig_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT sig_id, technology, vector, field, needle, confidence, edit_id FROM deciding WHERE op = 'put'
UNION ALL
SELECT sig_id, technology, vector, field, needle, confidence, NULL FROM signatures ANTI JOIN deciding USING (sig_id)
