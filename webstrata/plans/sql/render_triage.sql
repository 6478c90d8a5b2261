-- uses: unique_pages, tokens
WITH measured AS (
    SELECT id AS response_id,
           coalesce(sum(length(regexp_replace(token, '\s', '', 'g'))) FILTER (token IN ('<', '</')
               OR token NOT LIKE '<%'), 0)::INT
               AS visible_chars,
           count(*) FILTER (tag = 'script')::INT AS n_scripts
    FROM tokens WHERE kind = 'page' GROUP BY id
)
SELECT response_id, domain,
       CASE WHEN regexp_full_match(coalesce(body, ''), '\s*') THEN 'empty_body'
            WHEN n_scripts > 0 AND visible_chars < 50 THEN 'script_shell' END AS reason,
       visible_chars, n_scripts
FROM unique_pages JOIN measured USING (response_id) WHERE reason IS NOT NULL
