-- uses: unique_pages, built_in_hits, built_in_rules, own_paths
WITH hits AS (
    SELECT id, technology FROM built_in_hits WHERE kind = 'page' AND vector <> 'link' AND part = 'value'
    UNION
    SELECT id, technology FROM own_paths JOIN built_in_rules ON vector = 'link' AND ends_with(path, needle)
)
SELECT response_id, list_sort(list_distinct(list(technology))) AS names
FROM unique_pages LEFT JOIN hits ON id = response_id GROUP BY ALL
