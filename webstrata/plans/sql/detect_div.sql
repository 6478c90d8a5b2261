-- uses: page_rows, built_in_hits
SELECT response_id, domain, technology
FROM page_rows
JOIN (SELECT DISTINCT id, technology FROM built_in_hits WHERE kind = 'page' AND vector = 'div') ON id = response_id
