-- uses: catalog_hits
SELECT id AS response_id, technology, least(sum(greatest(coalesce(confidence, 100), 0)), 100)::INT AS score,
       count(*)::INT AS n_rules, count(DISTINCT vector)::INT AS n_vectors
FROM catalog_hits WHERE kind = 'page' GROUP BY id, technology HAVING score >= 50
