-- uses: catalog_stacks, catalog_update, latest_pages, doc_values
WITH earlier AS (SELECT site, unnest(names) AS technology FROM catalog_stacks), later AS (
    SELECT site, technology
    FROM latest_pages JOIN doc_values AS found ON kind = 'page' AND id = response_id
    JOIN catalog_update AS rule
      ON rule.vector = found.vector AND found.field = if(rule.vector = 'header', nullif(lower(rule.field), ''), '')
    WHERE needle <> '' AND contains(value, lower(needle))
)
SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
