-- uses: stacks, audited
SELECT technology, count(*) FILTER (found AND used) AS tp, count(*) FILTER (used IS NULL) AS fp,
       count(*) FILTER (found IS NULL) AS fn,
       tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall
FROM (SELECT site, unnest(names) AS technology, true AS found FROM stacks SEMI JOIN audited USING (site))
FULL JOIN (SELECT site, unnest(known) AS technology, true AS used FROM audited) USING (site, technology)
GROUP BY technology
