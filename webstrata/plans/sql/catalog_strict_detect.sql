-- uses: unique_pages, doc_values, own_paths
WITH seen AS (
    SELECT id, vector, field, value FROM doc_values WHERE kind = 'page' AND vector <> 'link' AND part = 'value'
    UNION ALL SELECT id, 'link', '', path FROM own_paths
), hits AS (
    SELECT DISTINCT id, sig_id, technology
    FROM seen JOIN signatures AS rule
      ON rule.vector = seen.vector AND seen.field = if(rule.vector = 'header', nullif(lower(rule.field), ''), '')
    WHERE needle <> ''
      AND if(rule.vector = 'link' AND needle LIKE '.%', ends_with(value, lower(needle)), contains(value, lower(needle)))
)
SELECT response_id, domain, technology, string_agg(sig_id, ',' ORDER BY sig_id) AS sig_ids
FROM hits JOIN unique_pages ON id = response_id GROUP BY ALL
