-- uses: stacks, doc_links
WITH RECURSIVE edges AS (
    SELECT source, target, count(*) OVER (PARTITION BY source) AS n_outbound
    FROM (
        SELECT DISTINCT stacks.site AS source, host AS target FROM stacks
        JOIN doc_links ON kind = 'page' AND id = response_id
        WHERE tag = 'a' AND host NOT IN ('', stacks.site) AND host IN (SELECT site FROM stacks)
    )
), ranks(site, score, n_sites, iteration) AS (
    SELECT site, 1 / count(*) OVER (), count(*) OVER (), 0 FROM stacks
    UNION ALL
    SELECT own.site,
           (0.15 + 0.85 * (SELECT coalesce(sum(score), 0) FROM ranks
               WHERE site NOT IN (SELECT source FROM edges))) / own.n_sites
               + 0.85 * coalesce(sum(linking.score / n_outbound), 0),
           own.n_sites, own.iteration + 1
    FROM ranks AS own LEFT JOIN edges ON target = own.site LEFT JOIN ranks AS linking ON linking.site = source
    WHERE own.iteration < 20 GROUP BY own.site, own.n_sites, own.iteration
)
SELECT site, score, (SELECT count(*) FROM edges WHERE target = site) AS n_inbound, technologies
FROM ranks JOIN stacks USING (site) WHERE iteration = 20
