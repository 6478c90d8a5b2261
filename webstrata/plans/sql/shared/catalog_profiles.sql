-- uses: docs, catalog_hits
SELECT kind, id, list_sort(list_distinct(list(technology))) AS names
FROM docs LEFT JOIN catalog_hits USING (kind, id) GROUP BY ALL
