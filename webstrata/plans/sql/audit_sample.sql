-- uses: stacks, audited
SELECT technology, site, (row_number() OVER (PARTITION BY technology ORDER BY sha256(technology || '|' || site)))::INT
       AS draw, response_id
FROM (SELECT site, response_id, unnest(names) AS technology FROM stacks ANTI JOIN audited USING (site))
QUALIFY draw <= 10
