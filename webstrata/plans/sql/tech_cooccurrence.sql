-- uses: catalog_pairs
SELECT a AS tech_a, b AS tech_b, n_both, n_both / (n_a + n_b - n_both) AS jaccard, lift
FROM catalog_pairs WHERE a < b AND n_both >= 2
