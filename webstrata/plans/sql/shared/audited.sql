-- uses: latest_pages
SELECT site, response_id, list_distinct(list(technology)) AS known
FROM latest_pages JOIN known_stacks ON site = lower(known_stacks.domain) GROUP BY ALL
