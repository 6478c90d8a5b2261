-- uses: audited, page_profiles, strict_profiles, catalog_stacks, catalog_detect
WITH found AS (
    SELECT 'builtin' AS detector, known, unnest(names) AS technology FROM audited JOIN page_profiles USING (response_id)
    UNION ALL SELECT 'strict', known, unnest(names) FROM audited JOIN strict_profiles USING (response_id)
    UNION ALL SELECT 'catalog', known, unnest(names) FROM audited JOIN catalog_stacks USING (site)
    UNION ALL SELECT 'configured', known, technology FROM audited JOIN catalog_detect USING (site)
), counted AS (
    SELECT detector, count(*) FILTER (list_contains(known, technology)) AS tp, count(technology) - tp AS fp,
           (SELECT coalesce(sum(len(known)), 0)::BIGINT FROM audited) - tp AS fn
    FROM unnest(['builtin', 'strict', 'catalog', 'configured']) AS detectors(detector) LEFT JOIN found USING (detector)
    GROUP BY detector
)
SELECT *, tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM counted
