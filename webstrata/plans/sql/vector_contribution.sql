-- uses: catalog_match, latest_pages
WITH support AS (
    SELECT *, count(*) OVER (PARTITION BY site, technology) AS n_vectors
    FROM (SELECT DISTINCT site, technology, vector FROM catalog_match JOIN latest_pages USING (response_id))
)
SELECT vector, count(site) AS n_findings, count(*) FILTER (n_vectors = 1) AS n_exclusive,
       count(DISTINCT site) AS n_sites, count(DISTINCT technology) AS n_technologies
FROM unnest(['header', 'link', 'div', 'script', 'generator']) AS vectors(vector) LEFT JOIN support USING (vector)
GROUP BY vector
