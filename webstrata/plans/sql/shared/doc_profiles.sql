-- uses: docs, built_in_hits
SELECT kind, id, list_sort(list_distinct(list(technology))) AS names
FROM docs LEFT JOIN built_in_hits USING (kind, id) GROUP BY ALL
