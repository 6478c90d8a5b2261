-- uses: docs
SELECT kind, id, lower(header.name) AS name, arg_max(lower(coalesce(header.value, '')), place) AS value
FROM (SELECT kind, id, unnest(headers) AS header, generate_subscripts(headers, 1) AS place FROM docs)
WHERE header.name IS NOT NULL
GROUP BY ALL
