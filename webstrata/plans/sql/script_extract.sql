-- uses: page_rows, tokens, attributes
WITH scripts AS (
    SELECT id AS response_id, (row_number() OVER (PARTITION BY id ORDER BY number) - 1)::INT AS pos,
           max(value) FILTER (name = 'src') AS src, max(value) FILTER (name = 'type') AS script_type, start_tag,
           inline_text
    FROM tokens LEFT JOIN attributes USING (kind, id, number, tag)
    WHERE kind = 'page' AND tag = 'script' GROUP BY id, number, start_tag, inline_text
)
SELECT scripts.* FROM page_rows JOIN scripts USING (response_id)
