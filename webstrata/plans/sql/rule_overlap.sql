-- uses: catalog_match, latest_pages
WITH matched AS (
    SELECT site, sig_id, technology, vector, lower(needle) AS needle, count(*) OVER (PARTITION BY sig_id) AS n_sites
    FROM catalog_match JOIN latest_pages USING (response_id) JOIN signatures USING (sig_id, technology, vector)
), paired AS (
    SELECT rule.sig_id, cover.sig_id AS covered_by, rule.n_sites, count(*) AS n_both,
           rule.technology = cover.technology AS same_technology,
           rule.vector = cover.vector AND contains(rule.needle, cover.needle) AS needle_inside
    FROM matched AS rule JOIN matched AS cover ON rule.site = cover.site AND rule.sig_id <> cover.sig_id GROUP BY ALL
)
FROM paired WHERE n_sites >= 5 AND 100 * n_both >= 95 * n_sites
