-- uses: catalog_pairs
SELECT a AS technology, b AS implies, n_a AS n_sites, n_both, lift,
       EXISTS (FROM implications AS given WHERE given.technology = a AND given.implies = b) AS listed
FROM catalog_pairs WHERE n_both >= 5 AND 10 * n_both >= 8 * n_a
