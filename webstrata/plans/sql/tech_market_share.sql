-- uses: stacks
SELECT technology, count(*) AS n_sites, count(*) / (SELECT count(*) FROM stacks) AS share,
       (rank() OVER (ORDER BY count(*) DESC))::INT AS place
FROM (SELECT unnest(names) AS technology FROM stacks) GROUP BY technology
