-- uses: unique_pages, page_profiles, render_triage, latest_renders, doc_profiles
WITH rendered AS (
    SELECT response_id, names AS more
    FROM render_triage JOIN latest_renders USING (response_id) JOIN doc_profiles ON kind = 'render' AND id = render_id
)
SELECT response_id, domain,
       CASE WHEN reason IS NULL THEN 'static' WHEN more IS NULL THEN 'pending' ELSE 'rendered' END AS mode,
       array_to_string(list_sort(list_distinct(list_concat(names, more))), ',') AS technologies,
       (list_unique(list_concat(names, more)) - len(names))::INT AS n_added
FROM unique_pages JOIN page_profiles USING (response_id)
LEFT JOIN render_triage USING (response_id, domain) LEFT JOIN rendered USING (response_id)
