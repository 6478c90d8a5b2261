-- uses: unique_pages, page_profiles
WITH steps AS (
    SELECT site, response_id, fetched_at, names, lag(names) OVER visits AS earlier,
           lag(response_id) OVER visits AS previous_response_id
    FROM unique_pages JOIN page_profiles USING (response_id)
    WINDOW visits AS (PARTITION BY site ORDER BY fetched_at, response_id)
)
SELECT site, response_id, technology, if(list_contains(names, technology), 'added', 'removed') AS change, fetched_at,
       previous_response_id
FROM (SELECT *, unnest(list_concat(names, earlier)) AS technology FROM steps)
WHERE list_contains(names, technology) <> list_contains(earlier, technology)
