-- uses: docs, doc_profiles, doc_links, tokens
SELECT site AS host, count(*) AS n_pages, coalesce(sum(n_links), 0)::BIGINT AS n_links,
       coalesce(sum(n_internal), 0)::BIGINT AS n_internal_links, coalesce(sum(n_scripts), 0)::BIGINT AS n_scripts,
       array_to_string(list_sort(list_distinct(flatten(list(names)))), ',') AS technologies
FROM docs JOIN doc_profiles USING (kind, id)
LEFT JOIN (SELECT kind, id, count(*) AS n_links, count_if(internal) AS n_internal FROM doc_links
    GROUP BY ALL) USING (kind, id)
LEFT JOIN (SELECT kind, id, count_if(tag = 'script') AS n_scripts FROM tokens GROUP BY ALL) USING (kind, id)
WHERE kind = 'archive' GROUP BY site
