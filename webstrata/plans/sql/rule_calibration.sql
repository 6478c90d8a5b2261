-- uses: catalog_match, audited
WITH matched AS (SELECT sig_id, list_contains(known, technology) AS correct FROM catalog_match
    JOIN audited USING (response_id))
SELECT sig_id, technology, count(correct) AS n_matched, count(*) FILTER (correct) AS n_correct,
       coalesce(confidence, 100) AS old_confidence,
       floor((100 * n_correct + 2 * old_confidence) / (n_matched + 2))::INT AS new_confidence
FROM signatures LEFT JOIN matched USING (sig_id) GROUP BY sig_id, technology, confidence
