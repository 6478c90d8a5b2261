-- uses: latest_pages, doc_values
SELECT if(vector = 'header', field, vector) AS origin, regexp_extract(trim(value, ' '), '^[^ /]*') AS product,
       count(*) AS n_sites, min(value) AS example
FROM latest_pages JOIN doc_values AS found ON kind = 'page' AND id = response_id
WHERE (vector = 'generator' OR field IN ('server', 'x-powered-by')) AND product <> '' AND NOT EXISTS (
    FROM signatures AS rule
    WHERE rule.vector = found.vector AND (rule.vector = 'generator' OR lower(rule.field) = found.field)
      AND needle <> '' AND contains(value, lower(needle))
)
GROUP BY ALL
